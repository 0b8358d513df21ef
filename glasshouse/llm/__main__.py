"""CLI entry point for the corpus jobs: python -m glasshouse.llm JOB --input FOLDER --output FOLDER."""

import sys

from glasshouse.cli import main
from glasshouse.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS, program="glasshouse.llm"))
