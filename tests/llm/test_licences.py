"""Whole licence files and notices in running text."""

from tagpulse.llm.licence_scan import full_texts, scan_licences


def test_whole_licences_are_named_rightly(spark):
    files = []
    for name, text in full_texts():
        lines = text.splitlines()
        files.append((f"{name}/LICENSE", "Copyright (c) 2021 The Example Authors\n\n" + text))
        files.append((f"{name}/wrapped/COPYING.txt", " ".join(" ".join(lines).split())))
        files.append((f"{name}/src/main.c", "int main() { return 0; }"))
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {path: path.split("/")[0] for path, _ in files}


def test_notices_in_running_text(spark):
    filler = "the harbour was quiet that evening and the boats lay still while gulls circled over the empty market"
    files = {
        "a": f"{filler}. Released under the MIT License. {filler}.",
        "b": f"{filler} and this page is licensed under the Apache License, Version 2.0, as {filler}",
        "c": f"Copyright 2020 Someone. All rights reserved. {filler}",
        "d": "Copyright 2020 Someone. All rights reserved.\nLicensed under CC BY 4.0.",
        "e": f"{filler} with a driving licence and the permission of the harbour master, {filler}",
        "f": None,
    }
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert got == {"a": "MIT", "b": "Apache-2.0", "c": "LicenseRef-proprietary", "d": "CC-BY-4.0", "e": None, "f": None}
