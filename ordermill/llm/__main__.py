"""Entry point for ``python -m ordermill.llm``, which exposes each corpus job as a subcommand."""

import sys

from ordermill.cli import main
from ordermill.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS, purpose="Prepare text for training language models."))
