"""CLI entry point for the corpus jobs: `python -m tickloom.llm JOB --input DIR`."""

from tickloom.cli import main
from tickloom.llm import queries

main(modules=[queries])
