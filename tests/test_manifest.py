"""The storage manifest equals a direct walk of the export's files."""

import os
from urllib.parse import unquote

from fanout.functions.rules import BUILTIN_STATE_RULES
from fanout.plans.restaurants import restaurant_manifest, run_export
from fanout.sources.tables import table


def _walk(root):
    found = {}
    for slug in os.listdir(root):
        for dirpath, _, files in os.walk(os.path.join(root, slug)):
            parts = os.path.relpath(dirpath, os.path.join(root, slug)).split(os.sep)
            if len(parts) != 2:
                continue
            state, city = (unquote(p.split("=", 1)[1]) for p in parts)
            city = None if city == "__HIVE_DEFAULT_PARTITION__" else city
            data = [f for f in files if not f.startswith(("_", "."))]
            if data:
                found[(state, city)] = (len(data), sum(os.path.getsize(os.path.join(dirpath, f)) for f in data))
    return found


def test_manifest_matches_files_on_disk(spark, tables_root, scratch):
    root = f"{scratch}/root"
    run_export(table(spark, f"{tables_root}/odd", "restaurants"), BUILTIN_STATE_RULES, root)
    got = {(r.State, r.City): (r.n_files, r.n_bytes) for r in restaurant_manifest(spark, root).collect()}
    assert got == _walk(root)
