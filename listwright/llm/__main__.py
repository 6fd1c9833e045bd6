"""`python -m listwright.llm JOB ...` runs any job on a text corpus."""

from listwright.cli import main
from listwright.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
