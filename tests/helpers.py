import datetime as dt

from pyspark.sql import DataFrame

from raidscope.schemas import LINES

T = "2025-11-17 14:36:26.414"
H = f"{T}|v|Debug|app|"


def lines_frame(spark, texts, path="/logs/s/x application_000.log") -> DataFrame:
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], LINES)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows(df: DataFrame, *cols):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]
