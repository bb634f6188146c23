"""A plain-Python reading of property-sale CSV lines, used as a test oracle.

It walks each line character by character, independently of the regex
tokenizer the library uses, and applies the same acceptance rules.
"""

from __future__ import annotations

import math
import re

COLUMNS = ["uniqueid", "parcelid", "landuse", "propertyaddress", "saledate", "saleprice",
           "legalreference", "soldasvacant", "ownername", "owneraddress", "acreage",
           "taxdistrict", "landvalue", "buildingvalue", "totalvalue", "yearbuilt",
           "bedrooms", "fullbath", "halfbath"]
INT_COLS = {"saleprice", "landvalue", "buildingvalue", "totalvalue", "yearbuilt",
            "bedrooms", "fullbath", "halfbath"}


def split_line(text):
    """Return (fields, unbalanced)."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return fields + [None], True
                if k + 1 < n and text[k + 1] == '"':
                    buf.append(text[j:k + 1])
                    j = k + 2
                    continue
                buf.append(text[j:k])
                break
            end = k + 1
            if end < n and text[end] != ",":
                nxt = text.find(",", end)
                nxt = n if nxt < 0 else nxt
                fields.append(text[i:nxt])
                i = nxt
            else:
                fields.append("".join(buf))
                i = end
        else:
            nxt = text.find(",", i)
            nxt = n if nxt < 0 else nxt
            fields.append(text[i:nxt])
            i = nxt
        if i >= n:
            return fields, False
        i += 1


def number(value, column):
    if value in (None, ""):
        return None, False
    if column == "acreage":
        if not re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", value):
            return None, True
        v = float(value)
        import struct
        f = struct.unpack("f", struct.pack("f", v))[0] if abs(v) < 3.5e38 else math.inf
        return (None, True) if math.isinf(f) else (f, False)
    if not re.fullmatch(r"-?[0-9]+", value):
        return None, True
    v = int(value)
    lo, hi = (-2 ** 31, 2 ** 31 - 1) if column in INT_COLS else (-2 ** 63, 2 ** 63 - 1)
    return (v, False) if lo <= v <= hi else (None, True)


def read_lines(rows):
    """rows: iterable of (file_path, line_number, line).

    Returns (records by uniqueid, rejects list, malformed counts)."""
    records, rejects = {}, []
    malformed = {c: 0 for c in COLUMNS if c in INT_COLS or c == "acreage"}
    for path, number_in_file, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if text.strip() == "":
            continue
        fields, unbalanced = split_line(text)
        first = fields[0] if fields else None
        if first is not None and first.lower() == "uniqueid":
            continue
        if unbalanced:
            rejects.append((path, number_in_file, "unbalanced_quotes"))
            continue
        if len(fields) != len(COLUMNS):
            rejects.append((path, number_in_file, "field_count"))
            continue
        uid, bad = number(first, "uniqueid")
        if uid is None:
            rejects.append((path, number_in_file, "bad_uniqueid"))
            continue
        rec = {}
        for c, v in zip(COLUMNS, fields):
            v = None if v == "" else v
            if c in malformed:
                val, bad = number(v, c)
                malformed[c] += bad
                rec[c] = val
            elif c == "uniqueid":
                rec[c] = uid
            else:
                rec[c] = v
        key = (path, number_in_file)
        if uid not in records or key < records[uid][0]:
            records[uid] = (key, rec)
    return {u: r for u, (k, r) in records.items()}, rejects, malformed
