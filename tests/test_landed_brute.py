"""The landed curation against a plain-Python pass over the same landed files."""

import gzip
import hashlib
import io
import os
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timezone
from fractions import Fraction

import pyarrow.parquet as pq

from reelstats.plans import landing_job as LJ

STARS = {Fraction(h, 2) for h in range(1, 11)}
EXCLUDED = {"Adult", "Film-Noir", "Game-Show", "Music", "News", "Reality-TV", "Short", "Talk-Show"}
INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def member_lines(content, name, header):
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        info = next((i for i in z.infolist() if name in i.filename), None)
        if info is None:
            return []
        lines = z.read(info).decode("utf-8", "replace").split("\n")
    except (zipfile.BadZipFile, OSError, EOFError):
        return []
    return lines[1:] if lines[0] == header else []


def brute(folder):
    files = pq.read_table(f"{folder}/landed_files.parquet").to_pylist()
    manifest = {r["path"]: r["md5"].lower()
                for r in pq.read_table(f"{folder}/file_manifest.parquet").to_pylist()}
    ok = [f for f in files
          if manifest.get(f["path"]) in (None, hashlib.md5(f["content"]).hexdigest())]
    sums = defaultdict(list)
    titles = set()
    for f in ok:
        if f["path"].endswith(".zip"):
            links = {}
            for line in member_lines(f["content"], "links.csv", "movieId,imdbId,tmdbId"):
                p = line.split(",")
                if line and len(p) == 3 and INT.match(p[0]) and INT.match(p[1]):
                    links.setdefault(int(p[0]), set()).add(int(p[1]))
            for line in member_lines(f["content"], "ratings.csv", "userId,movieId,rating,timestamp"):
                p = line.split(",")
                if not (line and len(p) == 4 and INT.match(p[0]) and INT.match(p[1])
                        and DEC.match(p[2]) and INT.match(p[3])):
                    continue
                stars = Fraction(p[2])
                if stars not in STARS:
                    continue
                d = datetime.fromtimestamp(int(p[3]), tz=timezone.utc)
                for imdb in links.get(int(p[1]), ()):
                    sums[(imdb, date(d.year, d.month, 1))].append(stars)
        elif f["path"].endswith(".tsv.gz"):
            lines = gzip.decompress(f["content"]).decode().split("\n")
            for line in lines[1:]:
                p = line.split("\t")
                if len(p) != 9 or p[1] not in ("movie", "tvMovie") or p[8] == "\\N":
                    continue
                if set(p[8].split(",")) - EXCLUDED:
                    titles.add(int(p[0][2:]))
    monthly = {k: int(10 * sum(v) / len(v)) for k, v in sums.items() if k[0] in titles}
    counts = defaultdict(int)
    for imdb, _ in monthly:
        counts[imdb] += 1
    ordered = sorted(counts.values())
    threshold = ordered[int((len(ordered) - 1) * 0.75 + 0.5)] if ordered else None
    return {k: v for k, v in monthly.items() if counts[k[0]] >= threshold}


def test_landed_curation_matches_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.imdbId, r.date): r.rating for r in LJ.curate_landed_drops(spark, folder).collect()}
    assert got == brute(folder)
