import random
import re
import time

from kestrel.llm.licenses import NOTICES, Scanner, license_notices
from kestrel.llm.main_text import extract_texts, labelled_tree, main_text
from kestrel.llm.url_filter import Automaton, filter_urls


def test_automaton_agrees_with_regular_expressions():
    rng = random.Random(3)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**/", "**a", "c"]) for _ in range(rng.randint(0, 9))) for _ in range(80)]
    globs = [re.sub(r"\*{3,}", "**", g) for g in globs]
    texts = ["".join(rng.choice("aabbc/") for _ in range(rng.randint(0, 12))) for _ in range(500)]
    parts = lambda g: re.findall(r"\*\*|\*|[^*]", g)
    plain = [re.compile("".join({"**": ".*", "*": "[^/]*"}.get(x, re.escape(x)) for x in parts(g)), re.S) for g in globs]
    found = Automaton(globs).matches([t.encode() for t in texts])
    assert found.tolist() == [[p.fullmatch(t) is not None for p in plain] for t in texts]


def test_longest_host_rule_decides(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://x.net/a": ("x.net", "/a", "net/", "block"), "https://x.net": ("x.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "https://w.org/fr/": ("w.org", "/fr/", "org/fr/", "allow"), "https://x.com/a.net/": ("x.com", "/a.net/", None, "allow"),
        "https://ads-x.example.com/en/": ("ads-x.example.com", "/en/", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "://": ("", "", None, "allow")}
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages).collect()}
    assert found == dict(enumerate(cases.values()))
    assert filter_urls(pages.limit(0)).count() == 0


def test_article_is_told_from_its_surroundings(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=a>Home</a></nav><header>Site</header>
    <div class="ad">Buy this now</div><article><h1>A   title</h1><script>var t="</p>";</script><p>First &amp; <b>bold</b>&nbsp;words<br>here</p>
    <p>Short.</p><!-- <p>hidden</p> --><section class="comments"><p>I liked this one a lot, thanks for it</p></section>
    <form><label>Mail</label></form></article><footer>&copy; us</footer>"""
    tree = labelled_tree()
    assert main_text(page, tree) == "A title\nFirst & bold words here\nShort."
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (None, "u", "<script>x")],
                                  "page_id long, url string, html string")
    assert [r.n_chars for r in extract_texts(pages).collect()] == [len("A title\nFirst & bold words here\nShort."), 0, 0, 0, 0]
    assert extract_texts(pages.limit(0)).count() == 0


BODY = "<h1>The title</h1>" + "<p>" + "Plain words of an article follow one another here. " * 6 + "</p><p>Short.</p>"
LINES = "The title\n" + " ".join(["Plain words of an article follow one another here."] * 6) + "\nShort."


def test_names_of_wrappers_never_remove_the_article():
    tree = labelled_tree()
    menu, foot = "<nav><a href=a>Home</a></nav>", "<footer>About us</footer>"
    for name in ("page has-sidebar", "no-sidebar", "layout-header-fixed", "search", "with-comments", "siteBanner"):
        for article in (f"<article>{BODY}</article>", f"<div>{BODY}</div>"):
            assert main_text(f'<body><div class="{name}">{menu}{article}{foot}</div></body>', tree) == LINES
    assert main_text(f"<form action=x>{menu}<main>{BODY}</main><label>Mail</label></form>{foot}", tree) == LINES
    assert main_text(f'{menu}<article><div class="article-header"><h1>The title</h1></div>{BODY[18:]}</article>', tree) == LINES
    links = "<ul><li><a href=a>One</a></li><li><a href=b>Two words</a></li></ul><p><a href=c>A linked paragraph</a></p>"
    assert main_text(f"{menu}<article>{BODY}{links}</article>{foot}", tree) == LINES + "\nOne\nTwo words\nA linked paragraph"


def test_comments_stay_out_however_long_they_are():
    tree, comment = labelled_tree(), "<p>" + "I have a lot to say about this. " * 40 + "</p>"
    assert main_text(f'<article>{BODY}<div id="comments">{comment}</div></article>', tree) == LINES
    assert main_text(f'<article>{BODY}</article><section class="reader-comments">{comment}</section>', tree) == LINES


def test_neighbours_decide_where_no_markup_tells():
    menu = "".join(f"<div><a href=x>{w}</a></div>" for w in ("Home", "News", "Our shop"))
    long = "<div>" + "Plain words of an article follow one another here. " * 6 + "</div>"
    tree = labelled_tree()
    found = main_text(f"{menu}<div>Menu</div>{menu}{long}<div>Short one.</div>{long}{menu}<div>Imprint</div>", tree).split("\n")
    assert [line[:10] for line in found] == ["Plain word", "Short one.", "Plain word"]

    def used(node):
        return set() if isinstance(node, bool) else {node[0]} | used(node[2]) | used(node[3])
    assert {2, 4} <= used(tree)  # words of the blocks before and after


def test_broken_pages_take_time_in_proportion_to_their_length():
    tree = labelled_tree()
    for piece in ("<a ", "<a '", '<a b="', "<!--", "<script ", "<div>", "</li><li>", "<div class=comments>", "<![x"):
        begin = time.process_time()
        assert main_text(piece * (400_000 // len(piece)) + ("" if piece[-1] == ">" else "<p"), tree) == ""
        assert time.process_time() - begin < 5
    assert main_text(f"<article>{BODY}" + "<p>more</p>" * 50_000 + "</article>", tree) == LINES + "\nmore" * 50_000


def test_notices_are_confirmed_word_by_word(spark, odd_docs):
    scanner = Scanner(NOTICES)
    for name, notices in NOTICES.items():
        for notice in notices:
            text = f"some words before\n{notice}\nand after"
            assert [text[a:b] for _, a, b, *_ in scanner.scan(text)][:1] in ([notice], [notice.rstrip(".")]) or name in ("GPL-3.0", "GPL-2.0", "CC0-1.0")
    assert [n[0] for n in scanner.scan("x\nLicensed under CC BY-NC 4.0.\ny\nReleased under the MIT License.")] == ["CC-BY-NC-4.0", "MIT"]
    assert scanner.scan("Licensed under the Apache License, Version 1.1.") == []
    assert scanner.scan("He lost his driving license and asked for permission.") == []
    assert license_notices(odd_docs).count() == 0


def test_notices_are_found_in_their_usual_line_wrapping():
    scanner = Scanner(NOTICES)
    mit = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """BSD 3-Clause License

Copyright (c) 2020, A. Writer
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    gpl = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""
    apache = """    Licensed under the Apache License, Version 2.0 (the "License");
    you may not use this file except in compliance with the License.
    You may obtain a copy of the License at"""
    found = lambda text: [(name, " ".join(text[a:b].split())) for name, a, b, *_ in scanner.scan(text)]
    assert found(mit) == [("MIT", "MIT License"), ("MIT", NOTICES["MIT"][1])]
    assert found(bsd) == [("BSD-3-Clause", "BSD 3-Clause License"), ("all-rights-reserved", "All rights reserved."),
                          ("BSD-3-Clause", NOTICES["BSD-3-Clause"][1])]
    assert found(gpl) == [("GPL-3.0", NOTICES["GPL-3.0"][1])]
    assert found(apache) == [("Apache-2.0", NOTICES["Apache-2.0"][1])]
    assert [name for name, _ in found("\n\n".join([mit, bsd, gpl, apache]))] == [
        "MIT", "MIT", "BSD-3-Clause", "all-rights-reserved", "BSD-3-Clause", "GPL-3.0", "Apache-2.0"]
    assert found("The MIT License is short.") == []


def test_close_relatives_are_told_apart():
    scanner = Scanner(NOTICES)
    names = lambda text: [name for name, *_ in scanner.scan(text)]
    conditions = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
"""
    assert names(conditions + "\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS") == ["BSD-2-Clause"]
    assert names(conditions + "3. Neither the name of\nthe holder\nTHIS SOFTWARE IS PROVIDED") == ["BSD-3-Clause"]
    assert names("BSD 2-Clause License\n\n" + conditions) == ["BSD-2-Clause", "BSD-2-Clause"]
    for kind, version, name in (("Lesser ", "3", "LGPL-3.0"), ("Lesser ", "2.1", "LGPL-2.1"), ("Library ", "2", "LGPL-2.0"), ("Affero ", "3", "AGPL-3.0"),
                                ("", "3", "GPL-3.0"), ("", "2", "GPL-2.0")):
        assert names(f"""you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as
            published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.""") == [name]
        assert names(f"This library is licensed under the GNU {kind}General Public License, version {version}.") == [name]
    for kind, name in (("NoDerivatives", "ND"), ("NonCommercial-ShareAlike", "NC-SA"), ("NonCommercial-NoDerivatives", "NC-ND"), ("ShareAlike", "SA")):
        assert names(f"This work is licensed under a Creative Commons Attribution-{kind} 4.0 International License.") == [f"CC-BY-{name}-4.0"]
        assert names(f"Licensed under CC BY-{name} 4.0.") == [f"CC-BY-{name}-4.0"]
    assert names("""This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this file""") == ["MPL-2.0"]


def test_denied_notices_do_not_count():
    scanner = Scanner(NOTICES)
    for text in ("This work is not licensed under the GNU General Public License, version 3.", "It isn't licensed under the Apache License, Version 2.0.",
                 "The code is no longer released under the MIT License."):
        assert scanner.scan(text) == []
