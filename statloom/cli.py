"""Command-line interface for running batch and streaming jobs on a directory of tables."""

import argparse
from collections.abc import Sequence
from dataclasses import fields

from statloom.plans.attendance.job import AttendanceJob
from statloom.plans.attendance.streams import follow_attendance
from statloom.plans.brewing.job import BrewingJob
from statloom.plans.colleges.job import CollegeJob
from statloom.plans.episodes.forecast import RatingModel
from statloom.plans.episodes.job import EpisodeJob
from statloom.plans.food.job import FoodJob
from statloom.plans.hotels.job import HotelJob
from statloom.plans.hotels.streams import follow_parking_shares
from statloom.plans.job import Job
from statloom.plans.songs.job import SongJob
from statloom.plans.stories.job import StoryJob
from statloom.plans.stories.streams import follow_word_counts
from statloom.plans.street_trees.job import StreetTreeJob
from statloom.plans.vaccination.job import VaccinationJob
from statloom.session import build_session
from statloom.sources.catalog import read_table
from statloom.sources.csv_files import ingest_csv
from statloom.streaming.arrivals import run_available_now

JOBS: dict[str, type[Job]] = {
    "stories": StoryJob,
    "attendance": AttendanceJob,
    "hotels": HotelJob,
    "food": FoodJob,
    "vaccination": VaccinationJob,
    "colleges": CollegeJob,
    "episodes": EpisodeJob,
    "street-trees": StreetTreeJob,
    "brewing": BrewingJob,
    "songs": SongJob,
}

STREAMS = {
    "follow-word-counts": follow_word_counts,
    "follow-parking-shares": follow_parking_shares,
    "follow-attendance": follow_attendance,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command, input_path, output = (
        options.pop(name) for name in ("command", "input", "output")
    )
    spark = build_session(f"statloom {command}")
    if command in JOBS:
        report_names = options.pop("report")
        JOBS[command].from_folder(spark, input_path, **options).write(
            output, report_names
        )
    elif command == "save-rating-model":
        EpisodeJob.from_folder(spark, input_path, **options).save_model(output)
    elif command == "forecast-ratings":
        lines = read_table(spark, input_path, "episode_lines", options["multiline"])
        RatingModel.load(spark, options["model"]).forecast(lines).write.parquet(output)
    elif command == "ingest-csv":
        ingest_csv(spark, input_path, output=output, **options)
    elif options["once"]:
        run_available_now(STREAMS[command](spark, input_path, output))
    else:
        STREAMS[command](spark, input_path, output).start().awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument("input", help="folder of NAME.parquet or NAME.csv tables")
        command.add_argument("output", help="folder for the results")
        if name not in STREAMS:
            command.add_argument(
                "--multiline",
                action=argparse.BooleanOptionalAction,
                help="whether quoted CSV fields hold line breaks [found out by a scan]",
            )
        return command

    for name, job in JOBS.items():
        command = add_command(name, job.__doc__)
        reports = job.reports()
        command.epilog = "reports:\n" + "\n".join(
            f"  {n}: {text}" for n, text in reports.items()
        )
        command.add_argument(
            "--report",
            action="append",
            choices=reports,
            metavar="NAME",
            help="default: all",
        )
        for field in fields(job)[len(fields(Job)) :]:
            flag = "--" + field.name.replace("_", "-")
            default = field.default
            command.add_argument(
                flag, type=field.type, default=default, help=f"[{default}]"
            )
    add_command(
        "save-rating-model", "Fit the lasso of episode ratings and save it as OUTPUT."
    )
    command = add_command(
        "forecast-ratings", "Predict the ratings of scripts by a saved model."
    )
    command.add_argument(
        "--model", required=True, help="the OUTPUT of save-rating-model"
    )
    command = add_command(
        "ingest-csv", "Store the CSV files INPUT as a typed table with faults."
    )
    command.add_argument(
        "--schema", required=True, help="such as 'id bigint, name string'"
    )
    command.add_argument(
        "--ids", nargs="+", required=True, help="the columns that name a record"
    )
    for name, stream in STREAMS.items():
        command = add_command(name, stream.__doc__)
        command.add_argument(
            "--once", action="store_true", help="stop after what has arrived"
        )
    return parser
