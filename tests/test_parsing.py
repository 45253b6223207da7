import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from raidscope.functions import event_time, is_application_log
from raidscope.operators import raids as R
from tests.helpers import H, T, lines_frame, ts

# Raid-line parser cases: (line, (event_ts, ip, map_raw, raid_id, dc_name, dc_code)) or None
# when the line is not a raid line. Profile ids, addresses and server ids are made up.
PARSER_CASES = [
    (H + "'Profileid: p, Ip: 203.0.113.45, Port: 17007, Location: bigmap, Sid: DE-FRM03G002_x, shortId: QRAID7'",
     (T, "203.0.113.45", "bigmap", "QRAID7", "DE-FRM", "03")),
    (H + "Profileid: p, ip: 1.1.1.1", None),
    (H + "Ip: 1.1.1.1, Location: bigmap", None),
    (f"{T}|v|Profileid: p, Ip: 1.1.1.1", None),
    (f"{T}|v|Debug|Profileid: p, Ip: 1.1.1.1", (T, "1.1.1.1", None, None, None, None)),
    (H + "Profileid: p, Ip:1.1.1.1, Location: Woods", (T, None, "Woods", None, None, None)),
    (H + "Ip: 1.1.1.1, Profileid: p", (T, None, None, None, None, None)),
    (H + "Profileid: p, HostIp: 2.2.2.2, Ip: 1.1.1.1", (T, "2.2.2.2", None, None, None, None)),
    (H + "Profileid: p, Ip: , Location: \tWoods ,", (T, "", "Woods", None, None, None)),
    (H + "Profileid: p, Ip: x, shortId: AB, Mode: y'", (T, "x", None, "AB, Mode: y", None, None)),
    (H + "Profileid: p, Ip: x, Sid: de-frm03_x", (T, "x", None, None, None, None)),
    (H + "Profileid: p, Ip: x, Sid: DE-FRM_03", (T, "x", None, None, None, None)),
    (H + "Profileid: p, Ip: x, Sid: APAC-SG006G002_x", (T, "x", None, None, "APAC-SG", "006")),
    (H + "Profileid: p, Ip: x, Sid: US-NY-C01_x", (T, "x", None, None, None, None)),
    ("bad|v|Debug|app|Profileid: p, Ip: x", (None, "x", None, None, None, None)),
    (H + "Profileid: p, Ip: x, Location: a|b", (T, "x", "a|b", None, None, None)),
]


def test_parser_cases(spark):
    lines = lines_frame(spark, [c[0] for c in PARSER_CASES])
    parsed = {r.line_no: r for r in R.parse_raids(lines).collect()}
    for i, (_, expected) in enumerate(PARSER_CASES, start=1):
        if expected is None:
            assert i not in parsed, i
            continue
        r = parsed[i]
        got = (r.event_ts, r.ip, r.map_raw, r.raid_id, r.dc_name, r.dc_code)
        want = (ts(expected[0]) if expected[0] else None,) + expected[1:]
        assert got == want, (i, got, want)


def test_repeated_rows_count_once_but_equal_text_on_two_lines_twice(spark):
    line = PARSER_CASES[0][0]
    lines = spark.createDataFrame(
        [("/r/a application.log", 1, line), ("/r/a application.log", 1, line), ("/r/a application.log", 2, line)],
        "file_path string, line_no long, line string",
    )
    assert R.parse_raids(lines).count() == 2
    assert R.stored_events(lines, dt.datetime(2026, 1, 1)).count() == 2


def test_stored_form_defaults(spark):
    now = dt.datetime(2026, 1, 1)
    lines = lines_frame(spark, ["n/a|v|Debug|app|Profileid: p, Ip: x", H + "Profileid: p, Ip: y, Location: Woods"])
    got = {r.line_no: r for r in R.stored_events(lines, now).collect()}
    first = got[1]
    assert first.event_ts == now and first.ts_imputed and first.ingested_at == now
    assert (first.map_raw, first.raid_id, first.dc_name, first.dc_code) == ("", "", "", "")
    assert first.event_date == dt.date(2026, 1, 1)
    assert got[2].event_ts == ts(T) and not got[2].ts_imputed
    assert first.file_id == hashlib.md5("/logs/s/x application_000.log".encode("utf-8")).hexdigest()


def test_event_time_shapes(spark):
    cases = {
        "2025-11-17 14:36:26.414|x": ts("2025-11-17 14:36:26.414"),
        "2025-11-17T14:36:26|x": ts("2025-11-17 14:36:26"),
        "2025-11-17 14:36:26|x": ts("2025-11-17 14:36:26"),
        "\ufeff2025-11-17 14:36:26.5|x": ts("2025-11-17 14:36:26.500"),
        " 2025-11-17 14:36:26.123456 |x": ts("2025-11-17 14:36:26.123456"),
        "2025-11-31 10:00:00|x": None,
        "2025-11-17 24:00:00|x": None,
        "17-11-2025 10:00:00|x": None,
        "n/a|x": None,
        "|x": None,
        "2025|x": None,
        "2025-11-17 14:36:26.1234567|x": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.t for r in df.select("line", event_time(F.col("line")).alias("t")).collect()}
    assert got == cases


def test_file_name_rule(spark):
    accepted = ["x application_000.log", "x application.log", "APPLICATION_7.LOG", "myapplication.log"]
    rejected = ["application_.log", "application_a.log", "application.log.bak", "x traces.log", "application_000.log.bak"]
    df = spark.createDataFrame([(n,) for n in accepted + rejected], "name string")
    kept = {r.name for r in df.filter(is_application_log(F.col("name"))).collect()}
    assert kept == set(accepted)


def test_quarantine_and_filter_partition_ip_lines(spark):
    texts = [c[0] for c in PARSER_CASES] + ["no address here", "x|y|z|w|Ip: 1 but no profile"]
    lines = lines_frame(spark, texts)
    kept = {r.line_no for r in R.raid_line_filter(lines).collect()}
    rejected = {r.line_no: r.reason for r in R.rejected_lines(lines).collect()}
    with_ip = {i + 1 for i, t in enumerate(texts) if "Ip:" in t}
    assert kept.isdisjoint(rejected) and kept | set(rejected) == with_ip
    assert 2 not in rejected and rejected[3] == "no_profileid" and rejected[4] == "few_fields"


def test_event_of_a_line_has_its_parsed_columns(spark):
    lines = lines_frame(spark, [c[0] for c in PARSER_CASES])
    event = R.raid_event(F.col("line"))
    events = {r.line_no: r.event and tuple(r.event) for r in lines.select("line_no", event.alias("event")).collect()}
    parsed = {r.line_no: tuple(r)[2:] for r in R.parse_raids(lines).collect()}
    assert events == {i: parsed.get(i) for i in events}


def test_copies_of_line_times_are_removed_without_the_text(spark):
    # Made-up lines, the first of them delivered twice.
    lines = lines_frame(spark, [H + "a", "no time"])
    times = R.line_event_times(lines.unionAll(lines.limit(1)))
    assert sorted((r.line_no, r.event_ts) for r in times.collect()) == [(1, ts(T)), (2, None)]
    plan = times._jdf.queryExecution().optimizedPlan().toString()
    grouped = re.search(r"Aggregate \[(.*?)\]", plan)[1]
    assert re.findall(r"(\w+)#", grouped) == ["file_path", "line_no", "event_ts"]
