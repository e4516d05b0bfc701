"""Command-line interface for the corpus jobs: ``python -m streetbook.llm list | run``."""

from streetbook.cli import main
from streetbook.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
