"""Write serving tables: whole-table replacement, appends, and JDBC targets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartflow.sources.tables import table_path


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write table ``name`` under ``root``; an existing table there is an error, never replaced.

    Jobs write new contents to a new folder; moving readers over to it is left to the catalogue or
    the deployment, so no job deletes data it did not make.
    """
    path = table_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Plain insert of rows into a keyless table, batched per round trip."""
    df.write.option("batchsize", str(batch_size)).mode("append").jdbc(url, table, properties=properties or {})
