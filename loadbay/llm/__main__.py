"""Entry point for running the corpus jobs with ``python -m loadbay.llm``."""

from loadbay.cli import main
from loadbay.llm.jobs import JOBS

if __name__ == "__main__":
    main(groups={"Jobs that prepare a text corpus for training.": JOBS})
