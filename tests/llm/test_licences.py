"""Whole-text licence lookup on small texts."""

from cartwheel.llm.licences import LAST_TERM, find_licences, known_licences


def found(spark, texts):
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.licence for r in sorted(rows, key=lambda r: r.doc_id)]


def test_known_licences_in_other_dress(spark):
    known = known_licences()
    docs = [(1, known["MIT"]), (2, "Copyright (c) 2020 Someone\n\n" + known["MIT"].upper().replace(",", " ,")),
            (3, known["ISC"].replace("\n", "\r\n  ")), (4, known["MIT"] + " And more."), (5, None), (6, ""), (7, "© 2021 X"),
            (8, known["MIT"].replace("sublicense", "sub-license")), (8, known["0BSD"]), (None, known["0BSD"])]
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id long, text string, digest string, licence string")
    got = sorted(((r.doc_id or 0, r.licence or "") for r in find_licences(frame).collect()))
    assert got == [(0, "0BSD"), (1, "MIT"), (2, "MIT"), (3, "ISC"), (4, ""), (5, ""), (6, ""), (7, ""), (8, "0BSD"), (8, "MIT")]
    assert find_licences(frame.limit(0)).count() == 0


def test_every_known_licence_is_told_from_the_others(spark):
    known = known_licences()
    assert found(spark, [" ".join(t.split(" ")) for t in known.values()]) == list(known)


def test_titles_owners_bullets_and_missing_advice(spark):
    known = known_licences()
    bullets = known["BSD-3-Clause"]
    for number in "123":
        bullets = bullets.replace(f"{number}. ", "* ")
    assert found(spark, [
        "The MIT License (MIT)\n\nCopyright © 2020 Someone\n\n" + known["MIT"],
        "BSD 3-Clause License\n\n(c) 2020 Someone\nAll rights reserved.\n\n" + bullets,
        bullets.replace("name of the copyright holder nor", "name of Someone & Sons, Inc. nor"),
        known["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Someone"),
        known["Apache-2.0"].split(LAST_TERM)[0] + LAST_TERM,
        known["Apache-2.0"].split(LAST_TERM)[0],
        "MIT License\n", "\n" * 200_000 + "a " * 200_000, known["MIT"].replace("free of charge", "for a small charge"),
    ]) == ["MIT", "BSD-3-Clause", "BSD-3-Clause", "Apache-2.0", "Apache-2.0", "Apache-2.0", None, None, None]
