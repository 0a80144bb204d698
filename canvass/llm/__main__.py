"""Entry point for running a corpus job with `python -m canvass.llm JOB ...`."""

from canvass.cli import discover_jobs, main
from canvass.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
