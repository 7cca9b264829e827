"""Genre network and per-genre rankings on random tag sets, against plain Python."""

from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstats.operators import network as N
from reelstats.operators import years as Y

# Tags include a lower-case variant, which must stay a separate tag.
TAGS = ["Action", "Comedy", "Drama", "drama", "Horror", "Romance"]

title = st.tuples(st.lists(st.sampled_from(TAGS), min_size=1, max_size=4, unique=True),
                  st.sampled_from([1.0, 2.5, 3.0, 3.5, 4.25]))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(title, min_size=1, max_size=25))
def test_network_and_rankings_match_python(spark, titles):
    rows = [(i + 1, f"t{i}", 2000, tags, rating) for i, (tags, rating) in enumerate(titles)]
    rated = spark.createDataFrame(
        rows, "id long, title string, year int, genres array<string>, avgRating double")
    counts = Counter(g for _, _, _, tags, _ in rows for g in tags)
    edges = Counter(pair for _, _, _, tags, _ in rows for pair in combinations(sorted(tags), 2))
    got_nodes = {r.id: r["count"] for r in N.genre_nodes(rated).collect()}
    got_edges = {(r.source, r.target): r.value for r in N.genre_edges(rated).collect()}
    assert got_nodes == dict(counts)
    assert got_edges == dict(edges)
    per = defaultdict(list)
    for i, _, _, tags, rating in rows:
        for g in tags:
            per[g].append((-rating, i))
    expected = {(g, rank + 1): i for g, items in per.items()
                for rank, (_, i) in enumerate(sorted(items)[:3])}
    got_top = {(r.genre, r["rank"]): r.id for r in Y.top_titles_by_genre(rated).collect()}
    assert got_top == expected
