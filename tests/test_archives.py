"""Archives read from a folder give what the same files give as table rows."""

import os
import zipfile

from oracle import normalise

from reelstats.sources import landed as L
from reelstats.sources.archives import file_checksums, read_archives
from reelstats.sources.tables import read_input


def test_archives_in_a_folder(spark, sf001, scratch):
    landed = read_input(spark, sf001, "landed_files")
    for r in landed.collect():
        os.makedirs(os.path.dirname(f"{scratch}/{r.path}"), exist_ok=True)
        with open(f"{scratch}/{r.path}", "wb") as file:
            file.write(bytes(r.content))
    lines = read_archives(spark, scratch)
    files = {os.path.splitext(r.path)[1] for r in landed.select("path").collect()}
    members = landed.where("path LIKE '%.zip'").count() * 2 + landed.where("path LIKE '%.tsv.gz'").count()
    assert files == {".zip", ".gz"} and lines.rdd.getNumPartitions() == members
    assert normalise(lines.collect()) == normalise(L.landed_lines(landed, [L.VOTES, L.LINKS, L.DUMP]).collect())
    manifest = read_input(spark, sf001, "file_manifest")
    assert normalise(L.compare_checksums(file_checksums(spark, scratch), manifest).collect()) == normalise(
        L.verify_checksums(landed, manifest).collect())


def test_an_archive_larger_than_a_cell(spark, scratch):
    """A made-up archive of over 2 GiB, most of which is filling."""
    with zipfile.ZipFile(f"{scratch}/large.zip", "w", zipfile.ZIP_STORED) as archive:
        with archive.open("drop/filling.bin", "w", force_zip64=True) as member:
            for _ in range(33):
                member.write(bytes(1 << 26))
        archive.writestr("drop/ratings.csv", L.VOTES_HEADER + "\n" + "\n".join(f"{n},1,3.5,100" for n in range(1000)))
    try:
        assert os.path.getsize(f"{scratch}/large.zip") > 2 ** 31
        votes, _ = L.parse_vote_lines(read_archives(spark, scratch, "votes"))
        assert votes.count() == 1000
    finally:
        os.truncate(f"{scratch}/large.zip", 0)
