"""Command-line entry point for the corpus jobs: ``python -m groundtime.llm JOB ...``."""

from groundtime.cli import main
from groundtime.llm import jobs

main(modules=[jobs], description="Prepare text corpora for training language models.")
