"""CLI for the corpus jobs: ``python -m riskframe.llm JOB DATA_DIR [options]``."""

import sys

from riskframe.catalogue import get_module_jobs
from riskframe.cli import main
from riskframe.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
