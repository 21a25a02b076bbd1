"""``python -m tallymill.llm JOB``: the command line for the training-data jobs."""

from tallymill.catalog import discover_jobs
from tallymill.cli import main
from tallymill.llm import jobs
from tallymill.llm.tables import SCHEMAS

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs), tables=SCHEMAS)
