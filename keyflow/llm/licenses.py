"""License scans: known sentences and ordered rules over them.

A text is cut into sentences, each normalised to lower-case words and looked up among known
license sentences, as it stands or else without what varies between texts, such as names and
lead-ins; a license is reported when the known sentences of one of its rules occur in their
order, with anything between. What is no known sentence up to its full stop is read again by
paragraphs, then by lines, since license texts come as single lines, wrapped or below a title.
Null and empty texts hold no license.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licenses as normalised text, as in "licensed under the MIT License".
NAMES = {
    "MIT": ["mit license", "mit"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license"],
} | {
    f"GPL-{n}.0": [f"gnu general public license version {n}", f"gnu general public license v{n} 0", f"gnu gpl version {n}",
                   f"gnu gplv{n}", f"gnu gpl v{n}", f"gplv{n}", f"gpl v{n}", f"gpl {n} 0"] for n in (2, 3)
} | {
    f"CC-{short.upper().replace(' ', '-')}-4.0": [f"cc {short} 4 0", f"creative commons {long} 4 0 international license",
                                                  f"creative commons {long} 4 0 international"]
    for short, long in {"by": "attribution", "by nc": "attribution noncommercial", "by sa": "attribution sharealike",
                        "by nd": "attribution noderivatives", "by nc sa": "attribution noncommercial sharealike",
                        "by nc nd": "attribution noncommercial noderivatives"}.items()
}

#: Known sentences as normalised text, some in several wordings.
SENTENCES = {f"{name.lower()}-line": [f"licensed under {words}" for words in wordings] for name, wordings in NAMES.items()} | {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "gpl-free": "this program is free software",
    "gpl-3-grant": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-2-grant": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl-2-later": "either version 2 of the license or at your option any later version",
    "gpl-3-later": "either version 3 of the license or at your option any later version",
    "gpl-2-only": "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "bsd-use": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": ["all advertising materials mentioning features or use of this software must display the following acknowledgement",
                        "all advertising materials mentioning features or use of this software must display the following acknowledgment"],
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission",
}

#: (license, known sentences in order). A sentence after "!" must not follow, up to where the
#: rule's first sentence occurs again.
RULES = [(name, [f"{name.lower()}-line"]) for name in NAMES] + [
    ("MIT", ["mit-grant", "mit-notice"]), ("Apache-2.0", ["apache-grant", "apache-use"]),
    ("GPL-3.0", ["gpl-free", "gpl-3-grant"]), ("GPL-3.0", ["gpl-free", "gpl-terms", "gpl-3-later"]),
    ("GPL-2.0", ["gpl-free", "gpl-2-grant"]), ("GPL-2.0", ["gpl-free", "gpl-terms", "gpl-2-later"]), ("GPL-2.0", ["gpl-free", "gpl-2-only"]),
    ("BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary", "!bsd-advertising", "!bsd-names"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "!bsd-advertising", "bsd-names"]),
    ("BSD-4-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
]

_UNDER = r"(?:licensed|released|distributed|published|provided|available)"

#: What varies between texts of one license, and what stands for it in the known sentences.
_VARIANTS = [
    (r"^.* (?=permission is hereby granted free|redistributions? )", ""),
    (r"^.* may (?:not )?be used to endorse", "may be used to endorse"),
    (r"^.* is free software$", "this program is free software"),
    (rf"^(?!(?:.* )?(?:if|whether|no|not|none|nothing|never|neither) )(?:.* )?{_UNDER} under (?:the terms of )?(?:the |an? )?", "licensed under "),
    (r"^(licensed under .*?) see .*$", "$1"),
]

#: Every known sentence holds one of these, so a text with none needs no reading.
_HINT = rf"(?i)licen|permission|copyright|redistribut|free software|{_UNDER}\s+under"

#: Ends of what is looked up: sentences, then paragraphs, then lines.
_ENDS = (r"[.;:!?]+\s+", r"\n[^A-Za-z0-9\n]*\n", r"\n")


def known_sentences(text: Column, sentences: dict[str, str | list[str]]) -> Column:
    """The identifiers of the known sentences of a text, in their order."""
    table = F.create_map(*(x for name, wordings in sentences.items()
                           for words in ([wordings] if isinstance(wordings, str) else wordings)
                           for x in (F.lit(words), F.array(F.lit(name)))))

    def look_up(part: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(part), "[^a-z0-9]+", " "))
        usual = words
        for pattern, instead in _VARIANTS:
            usual = F.regexp_replace(usual, pattern, instead)
        return F.coalesce(F.try_element_at(table, words), F.try_element_at(table, usual))

    def read(part: Column, ends: tuple[str, ...]) -> Column:
        none = F.array().cast("array<string>")
        if not ends:
            return none
        return F.flatten(F.transform(F.split(part, ends[0]), lambda own: F.coalesce(
            look_up(own), F.when(own.contains("\n"), read(own, ends[1:])), none)))

    return read(text, _ENDS)


def _holds(names: Column, order: list[str]) -> Column:
    """Whether a rule's sentences are among ``names``, identifiers with a space on either side."""
    behind = F.split(names, f" {order[0]} ")  # each part but the first follows the rule's first sentence
    steps = [f"(?!.* {name[1:]} )" if name[0] == "!" else f".*? {name} " for name in order[1:]]
    return F.exists(F.slice(behind, 2, F.size(behind)), lambda part: part.rlike("^" + "".join(steps)))


def scan_licenses(docs: DataFrame, sentences: dict[str, str | list[str]] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``doc_id``, ``licenses`` (sorted, without repeats) and ``sentences`` (identifiers in
    order) of every document; both are empty where nothing is known."""
    sentences, rules = sentences or SENTENCES, rules or RULES
    none = F.array().cast("array<string>")
    hinted = F.col("text").rlike(_HINT) if sentences is SENTENCES else F.col("text").isNotNull()
    found = docs.select("doc_id", F.when(hinted, known_sentences(F.col("text"), sentences)).otherwise(none).alias("sentences"))
    names = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    held = [F.when(_holds(names, order), F.lit(name)) for name, order in rules]
    return found.select("doc_id", F.array_sort(F.array_distinct(F.array_compact(F.array(*held)))).alias("licenses"), "sentences")
