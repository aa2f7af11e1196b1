"""Run one text job on a corpus folder: ``python -m tallyhouse.llm JOB --sources FOLDER``."""

import argparse
from collections.abc import Sequence

from tallyhouse.llm import jobs
from tallyhouse.session import start_session

JOBS = (
    jobs.mix_sources,
    jobs.judge_documents,
    jobs.predict_languages,
    jobs.score_documents,
    jobs.find_licences,
    jobs.find_contamination,
    jobs.cut_repeated_passages,
    jobs.group_near_duplicates,
    jobs.extract_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--sources", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output", help="new folder for the result; otherwise its top is shown"
    )
    args = parser.parse_args(argv)

    result_df = jobs_by_name[args.job](start_session(args.job), args.sources)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
