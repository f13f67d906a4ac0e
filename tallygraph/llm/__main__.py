"""Command-line entry point for the corpus jobs: ``python -m tallygraph.llm JOB``."""

from tallygraph import cli
from tallygraph.llm import queries

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(queries), program="tallygraph.llm")
