"""`python -m marketlens.llm`: list the corpus jobs, or run one."""

from marketlens.catalog import discover_jobs
from marketlens.cli import main
from marketlens.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs(queries))
