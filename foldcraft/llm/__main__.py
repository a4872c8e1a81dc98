"""Run one corpus job over a data folder and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from foldcraft.llm import jobs
from foldcraft.runtime import start_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_verdicts,
        jobs.near_duplicate_groups,
        jobs.secret_findings,
        jobs.language_predictions,
        jobs.mixture_draws,
        jobs.word_piece_counts,
        jobs.bpe_round_trip,
        jobs.packed_sequences,
        jobs.shard_placement,
        jobs.embedding_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m foldcraft.llm", description=__doc__
    )
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    JOBS[options.job](
        start_session(f"foldcraft {options.job}"), options.data_dir
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
