"""JDBC table existence check that distinguishes a missing table from a connection failure."""

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, SparkSession

# The standard SQLSTATE class that covers references to undefined objects.
_UNDEFINED_OBJECT_SQLSTATE_CLASS = "42"


def jdbc_table_exists(spark: SparkSession, reader: DataFrameReader) -> bool:
    """Return whether the table queried by `reader` exists. Any other error is re-raised."""
    try:
        reader.load()
    except Py4JJavaError as error:
        if _sql_state(spark, error).startswith(_UNDEFINED_OBJECT_SQLSTATE_CLASS):
            return False
        raise
    return True


def _sql_state(spark: SparkSession, error: Py4JJavaError) -> str:
    cause = error.java_exception
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState() or ""
        cause = cause.getCause()
    return ""
