"""Run a corpus job from the command line: `python -m fitloom.llm JOB DATA_DIR`."""

from fitloom.cli import main
from fitloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
