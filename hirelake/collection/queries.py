"""Entry points that read the collectors' settings."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.collection import planning
from hirelake.sources import settings
from hirelake.sources.inputs import read_input


def read_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw search terms from every CSV settings file."""
    return settings.parse_search_terms(read_input(spark, data_dir, "config_files"))


def read_site_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a run that each JSON settings file has a URL and terms for every site."""
    config_files = read_input(spark, data_dir, "config_files")
    return settings.parse_site_settings(
        config_files, read_input(spark, data_dir, "sites")
    )


def search_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the searches for a collection run, with their URLs."""
    config_files = read_input(spark, data_dir, "config_files")
    return planning.build_live_work_list(
        read_input(spark, data_dir, "sites"), config_files
    )


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which planned searches returned a usable page on each day."""
    captures = read_input(spark, data_dir, "captures")
    return planning.compute_search_coverage(search_work_list(spark, data_dir), captures)
