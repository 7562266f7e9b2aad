"""A plain-Python reading of delivery lines, used as the brute-force check
of the Spark parser.  It walks each file character by character."""

from __future__ import annotations

import collections
import re

import duckdb

HEADER = (
    "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,"
    "HelpfulnessDenominator,Score,Time,Summary,Text"
)
NUMERIC = {0: 2**63, 4: 2**31, 5: 2**31, 6: 2**31, 7: 2**63}


def _split_records(lines):
    """Yield (first_line_no, raw, fields, well_formed) per record of one file."""
    text = "\n".join(lines)
    records = []
    i, n = 0, len(text)
    line_no = 1
    while i <= n:
        start, start_line = i, line_no
        fields, cur, in_q, at_start, ok = [], [], False, True, True
        while i < n:
            c = text[i]
            if in_q:
                if c == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        cur.append('"')
                        i += 1
                    else:
                        in_q = False
                else:
                    if c == "\n":
                        line_no += 1
                    cur.append(c)
            elif c == '"':
                if at_start:
                    in_q = True
                else:
                    ok = False
                    cur.append(c)
            elif c == ",":
                fields.append("".join(cur))
                cur, at_start = [], True
                i += 1
                continue
            elif c == "\n":
                break
            else:
                if not at_start and cur and cur[0] == '"':
                    ok = False
                cur.append(c)
            at_start = False
            i += 1
        fields.append("".join(cur))
        records.append((start_line, text[start:i], fields, ok and not in_q))
        i += 1
        line_no += 1
    return records


def parse_file(lines):
    """Good and bad records of one file's lines (in line order)."""
    if lines and lines[0].startswith("﻿"):
        lines = [lines[0][1:]] + lines[1:]
    if lines and lines[0].endswith("\r"):
        lines = [l[:-1] if l.endswith("\r") else l for l in lines]
    good, bad = [], []
    for line_no, raw, fields, ok in _split_records(lines):
        if line_no == 1 and raw == HEADER:
            continue
        if raw == "":
            continue
        if len(fields) != 10 or not ok:
            bad.append((line_no, raw, "fields"))
            continue
        typed, reason = [], None
        for pos, f in enumerate(fields):
            if pos in NUMERIC:
                if f == "":
                    typed.append(None)
                elif re.fullmatch(r"-?[0-9]+", f) and -NUMERIC[pos] <= int(f) < NUMERIC[pos]:
                    typed.append(int(f))
                else:
                    reason = "number"
            else:
                typed.append(f if f != "" else None)
        if reason:
            bad.append((line_no, raw, reason))
        else:
            good.append((line_no, typed))
    return good, bad


def plain_records(tables_dir: str):
    """(good rows, bad rows) over the delivery-line table of ``tables_dir``."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, line_no, line, delivered_at FROM "
        f"read_parquet('{tables_dir}/review_csv_lines.parquet') ORDER BY file_name, line_no"
    ).fetchall()
    files = collections.defaultdict(list)
    delivered = {}
    for f, _, line, at in rows:
        files[f].append(line)
        delivered[f] = at
    good_rows, bad_rows = [], []
    for f, lines in files.items():
        good, bad = parse_file(lines)
        good_rows += [tuple(t) + (f, n, delivered[f]) for n, t in good]
        bad_rows += [(f, n, raw, reason) for n, raw, reason in bad]
    return good_rows, bad_rows
