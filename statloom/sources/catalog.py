"""Schemas and readers for the jobs' named input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.sources.csv_files import read_csv
from statloom.sources.text_files import read_books
from statloom.storage import exists

# Schemas used to read CSV files and streams.
SCHEMAS = {
    "attendance": """attendance_id bigint, team string, team_name string, season_year int,
        week_no int, weekly_attendance double""",
    "book_lines": "book_id bigint, line_no bigint, text string",
    "brewing_materials": """brewery_id bigint, report_year int, report_month int, material string,
        month_current double""",
    "documents": "doc_id bigint, text string, source string",
    "episode_lines": """line_id bigint, season string, episode string, episode_name string,
        director string, writer string, speaker string""",
    "episode_ratings": "rating_id bigint, title string, imdb_rating double",
    "food_consumption": "country string, food_category string, consumption double",
    "hotel_bookings": """booking_id bigint, hotel string, is_canceled int, lead_time int,
        arrival_date_year int, arrival_date_month string, stays_in_weekend_nights int,
        stays_in_week_nights int, adults int, children int, babies int, meal string, adr double,
        required_car_parking_spaces int, total_of_special_requests int, reservation_status string,
        reservation_status_date date""",
    "lookups": "list_name string, entry string, mapped_to string",
    "school_diversity": """diversity_id bigint, school_name string, total_enrollment double,
        state string, category string, enrollment double""",
    "schools": """school_id bigint, school_name string, state string, school_type string,
        degree_length string, room_and_board double, in_state_tuition double,
        in_state_total double, out_of_state_tuition double, out_of_state_total double,
        mmr double""",
    "songs": "release_year int, points double, gender string",
    "standings": """standing_id bigint, team string, team_name string, season_year int,
        margin_of_victory double, strength_of_schedule double, playoffs string""",
    "street_trees": """tree_id bigint, legal_status string, species string, address string,
        site_info string, caretaker string, planted_on date, dbh int, plot_size string,
        latitude double, longitude double""",
}


class TableFolder(dict[str, DataFrame]):
    """A mapping of table names to DataFrames, loaded lazily from a folder."""

    def __init__(
        self, spark: SparkSession, folder: str, multiline: bool | None = None
    ) -> None:
        super().__init__()
        self._spark = spark
        self._folder = folder
        self._multiline = multiline

    def __missing__(self, name: str) -> DataFrame:
        self[name] = read_table(self._spark, self._folder, name, self._multiline)
        return self[name]


def read_table(
    spark: SparkSession, folder: str, name: str, multiline: bool | None = None
) -> DataFrame:
    """Read ``NAME.parquet``, falling back to ``NAME.csv``. Either can be a file or a folder.

    ``book_lines`` can also be read from a ``books`` folder with one text file per book.
    ``multiline`` specifies whether quoted CSV fields contain line breaks; if None, a scan detects it.
    """
    base_path = f"{folder}/{name}"
    if exists(spark, f"{base_path}.parquet"):
        return spark.read.parquet(f"{base_path}.parquet")
    if exists(spark, f"{base_path}.csv"):
        return read_csv(spark, f"{base_path}.csv", SCHEMAS.get(name), multiline)
    if name == "book_lines" and exists(spark, f"{folder}/books"):
        return read_books(spark, f"{folder}/books")
    raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def get_lookup_list(
    lookups: DataFrame, list_name: str, key_col: str, value_col: str
) -> DataFrame:
    """Select one list from ``lookups``, aliasing its columns to ``key_col`` and ``value_col``."""
    entries = lookups.where(col("list_name") == list_name)
    return entries.select(
        col("entry").alias(key_col), col("mapped_to").alias(value_col)
    )


def get_stop_words(lookups: DataFrame) -> DataFrame:
    """Return each stop ``word`` with its source ``lexicon``."""
    return get_lookup_list(lookups, "stop_word", "word", "lexicon")
