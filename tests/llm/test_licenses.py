"""The files are made up for these tests."""

from cyclebook.llm.licenses import file_licences

FILES = [
    (1, "LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy"),
    (2, "src/main.py", "print(1)"),
    (3, "src/vendor/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    (4, "src/vendor/deep/er/tool.c", "int main;"),
    (5, "src/vendor/own.c", "/* x */\nLicensed under the Apache License, Version 2.0."),
    (6, "src/vendors/other.c", None),
    (7, "docs/LICENSE", "the licence of a driver"),
    (8, "docs/a.txt", ""),
    (9, None, "Licensed under CC BY-NC 4.0."),
    (10, "src/long.txt", "word " * 50_000 + "\nReleased under the MIT License."),
]


def test_notices_and_inheritance(spark):
    files = spark.createDataFrame([(*f, "x", 1) for f in FILES], "doc_id long, path string, text string, licence string, word int")
    got = {r.id: (r.licence, r.origin, r.licence_path) for r in file_licences(files).collect()}
    assert got == {
        1: ("MIT", "own", "LICENSE"), 2: ("MIT", "inherited", "LICENSE"), 3: ("GPL-3.0", "own", "src/vendor/COPYING.txt"),
        4: ("GPL-3.0", "inherited", "src/vendor/COPYING.txt"), 5: ("Apache-2.0", "own", "src/vendor/own.c"),
        6: ("MIT", "inherited", "LICENSE"), 7: ("MIT", "inherited", "LICENSE"), 8: ("MIT", "inherited", "LICENSE"),
        9: ("CC-BY-NC-4.0", "own", None), 10: ("MIT", "own", "src/long.txt"),
    }


def test_without_a_licence_file(spark):
    files = spark.createDataFrame([(1, "a/b", "text"), (2, "LICENSE", "nothing said")], "doc_id long, path string, text string")
    assert {(r.id, r.licence, r.origin) for r in file_licences(files).collect()} == {(1, None, "none"), (2, None, "none")}
    assert file_licences(files.limit(0)).count() == 0


MIT_TEXT = """Copyright (c) 2021 {}

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_TEXT = """Copyright (c) 2021, {}

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3_TEXT = BSD_TEXT + """

3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GPL_HEADER = """# Copyright (C) 2021 {}
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
NOTICES = [
    ("MIT", "Copyright 2020 {}\nReleased under the MIT License."), ("MIT", "// SPDX-License-Identifier: MIT\n// {}"), ("MIT", MIT_TEXT),
    ("BSD-2-Clause", BSD_TEXT), ("BSD-3-Clause", BSD_3_TEXT), ("GPL-3.0", GPL_HEADER), ("GPL-2.0", GPL_HEADER.replace("version 3", "version 2")),
    ("LGPL-3.0", GPL_HEADER.replace("GNU", "GNU Lesser")), (None, "Copyright 2020 {}, mit Genehmigung. All rights reserved."),
]


def test_notices_with_names_of_holders_among_many(spark):
    rows = [(i, f"d{i}/f", NOTICES[i % len(NOTICES)][1].replace("{}", f"Holder{i} Family{i * 7}")) for i in range(2_000)]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    assert {r.id: r.licence for r in file_licences(files).collect()} == {i: NOTICES[i % len(NOTICES)][0] for i in range(2_000)}
