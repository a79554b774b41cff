"""Run one job: ``python -m sketchgrade <job> <data_dir> [<out_dir>]``.

Without ``out_dir`` the first rows are printed; with it the result is
written to that new folder as parquet.  ``python -m sketchgrade load_exports
<export_dir> <out_dir>`` builds a data folder from raw CSV and JSON exports.
"""

from __future__ import annotations

import sys

from .catalog import JOBS
from .plans.ingest import load_exports
from .session import get_session


def main(argv: list[str]) -> int:
    if len(argv) == 3 and argv[0] == "load_exports":
        load_exports(get_session(), *argv[1:])
        return 0
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    spark = get_session()
    df = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
