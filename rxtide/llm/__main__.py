"""CLI entry point for the corpus jobs: ``python -m rxtide.llm <job> <source> [options]``."""

from rxtide import cli
from rxtide.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.discover_jobs(jobs))
