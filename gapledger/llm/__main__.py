"""Run a corpus job from the command line: `python -m gapledger.llm JOB SOURCE OUTPUT`."""

from gapledger.cli import main
from gapledger.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
