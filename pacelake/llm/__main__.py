"""Entry point for `python -m pacelake.llm` and for spark-submit."""

from pacelake.cli import main
from pacelake.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
