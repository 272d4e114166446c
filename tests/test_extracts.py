"""Bronze ingest of raw extract lines; the lines are made up for the tests."""

from tidewater import schemas
from tidewater.sources.registry import source_registry
from tidewater.operators.audit import RunStamp


def lines(spark, file_name, texts):
    rows = [(file_name, i + 1, bytearray(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.EXTRACT_LINES)


def test_source_registry_fails_on_missing_required_value(spark):
    import pytest
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    specs = spark.createDataFrame(
        [("A", None, None, None, ".csv", "bronze", "a", ",", "\\n", None, None, None, None, None, None)],
        schemas.SOURCE_SPECS,
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        source_registry(specs, RunStamp()).collect()
