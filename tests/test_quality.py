"""Spelling variants of city names against a Python normalisation."""

import unicodedata
from collections import Counter, defaultdict

from imobi.plans import reports as R
from imobi.sources.tables import read_listings


def fold(name: str) -> str:
    decomposed = unicodedata.normalize("NFKD", name.strip())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def test_city_spelling_variants(spark, odd_dir):
    listings = read_listings(spark, odd_dir)
    cities = [r.city for r in listings.select("city").collect() if r.city is not None]
    counts = Counter(cities)
    groups = defaultdict(list)
    for city, n in counts.items():
        groups[fold(city)].append((city, n))
    expected = {}
    for spellings in groups.values():
        if len(spellings) > 1:
            common = sorted(spellings, key=lambda x: (-x[1], x[0].encode()))[0][0]
            expected[common] = (len(spellings), sum(n for _, n in spellings))
    got = {r.common_spelling: (r.variants, r.listings)
           for r in R.city_spelling_variants(listings).collect()}
    assert got == expected
    assert got
