"""Run a corpus job: ``python -m propensity.llm JOB DATA_DIR [--output DIR]``."""

from propensity.__main__ import main
from propensity.llm import jobs

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        program="propensity.llm",
    )
