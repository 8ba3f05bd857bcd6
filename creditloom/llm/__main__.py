"""Run a corpus job from the command line: ``python -m creditloom.llm JOB DATA_DIR [options]``."""

import sys

from creditloom.cli import main
from creditloom.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
