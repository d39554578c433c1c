"""Access to a folder of landed tables stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


CRIME_RAW_COLUMNS = ["_id", "CATEGORIE", "DATE", "QUART", "PDQ", "X", "Y", "LONGITUDE",
                     "LATITUDE", "snapshot_file", "landed_at"]
ACCIDENT_RAW_COLUMNS = ["NO_SEQ_COLL", "DT_ACCDN", "HEURE_ACCDN", "GRAVITE", "CD_MUNCP", "MRC",
                        "LOC_LAT", "LOC_LONG", "NB_VICTIMES_TOTAL", "NB_VEH_IMPLIQUES",
                        "NB_MORTS", "NB_BLESSES_GRAVES", "NB_BLESSES_LEGERS", "RUE_ACCDN",
                        "NO_CIVIQ_ACCDN", "CD_GENRE_ACCDN", "CD_ETAT_SURFC", "CD_ECLRM",
                        "CD_COND_METEO", "VITESSE_AUTOR", "snapshot_file", "landed_at"]
