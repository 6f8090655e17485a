"""File round trips: exporting tables as delimited text and reading delivered files back.

Readers take the declared schema and fail on malformed values; writers never overwrite an
existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martspark.schemas import METER_CONFIG_HEADER, METER_CONFIGS, SHOPPERS
from martspark.session import scratch_dir
from martspark.sources.delimited import read_csv_table, read_pipe_table, write_records
from martspark.sources.tables import read_table
from martspark.sources.text import read_text_files


def export_configs(configs: DataFrame, folder: str) -> str:
    """Export meter configurations as headerless comma-delimited files into a new folder."""
    return write_records(configs, folder)


def read_exported_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export written by :func:`export_configs` with the declared schema."""
    return read_csv_table(spark, folder, METER_CONFIGS)


def export_and_reload_configs(spark: SparkSession, tables_dir: str, out_root: str | None = None
                              ) -> DataFrame:
    """Export the configuration table as headerless CSV into a new folder and read it back;
    the rows come back equal (quotes, commas, accents, trailing spaces and nulls survive)."""
    folder = f"{out_root or scratch_dir(spark, 'export')}/meter_configs"
    export_configs(read_table(spark, tables_dir, "meter_configs"), folder)
    return read_exported_configs(spark, folder)


def read_meter_config_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered configuration files (French header, ``NULL`` for missing values).

    Each file's header must name the declared columns; header lines repeated inside a file
    and blank lines give no row. Columns come out under their English names.
    """
    return read_csv_table(spark, path, METER_CONFIGS, header_names=METER_CONFIG_HEADER,
                          null_value="NULL")


def read_shopper_pipe_files(spark: SparkSession, path: str) -> DataFrame:
    """Read customer rows from headerless, pipe-terminated text files."""
    return read_pipe_table(spark, path, SHOPPERS)


def load_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files into (file_name, line_no, line)."""
    return read_text_files(spark, folder)


EXPORT_AND_RELOAD_CONFIGS_SQL = "SELECT * FROM meter_configs"
