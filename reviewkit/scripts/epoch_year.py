"""Reads ``review_id<TAB>epoch_s`` lines and writes ``review_id<TAB>year`` (UTC).

Lines whose time is not an integer are dropped.  Used as a row-piping script
in a SQL ``TRANSFORM ... USING`` step.
"""

import sys
import time


def main() -> None:
    for line in sys.stdin:
        review_id, _, epoch = line.rstrip("\n").partition("\t")
        try:
            year = time.gmtime(int(epoch)).tm_year
        except ValueError:
            continue
        sys.stdout.write(f"{review_id}\t{year}\n")


if __name__ == "__main__":
    main()
