"""Licence notices in texts, by family.

A line that speaks of rights or licences, or the lines around it over which a
notice is wrapped, is classified by logistic regression over its word n-grams.  The classes are families of licences and
"unknown", which is trained on other lines and on such talk that grants
nothing.  A temperature fitted to examples that training didn't see makes the
probabilities honest.  A prediction counts only if the lines also share
enough n-grams with a notice of the family.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.common import read

# Short notices as they are commonly written, by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Lizenziert unter der Apache-Lizenz, Version 2.0.",
        "Publié sous la licence Apache, version 2.0.",
        "Publicado bajo la licencia Apache, versión 2.0.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
        "Veröffentlicht unter der MIT-Lizenz.",
        "Publié sous la licence MIT.",
        "Publicado bajo la licencia MIT.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GPL v3 license.",
        "Distributed under the GPL, version 2.",
        "Released under GPLv3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Lizenziert unter der GNU General Public License, Version 3.",
        "Publié sous la licence publique générale GNU, version 3.",
        "Publicado bajo la Licencia Pública General de GNU, versión 3.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Lizenziert unter der GNU Lesser General Public License, Version 2.1.",
        "Publié sous la licence publique générale limitée GNU, version 2.1.",
        "Publicado bajo la Licencia Pública General Reducida de GNU, versión 2.1.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Veröffentlicht unter der BSD-Lizenz.",
        "Publié sous la licence BSD.",
        "Publicado bajo la licencia BSD.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "Lizenziert unter der Mozilla Public License, Version 2.0.",
        "Publié sous la licence publique Mozilla, version 2.0.",
        "Publicado bajo la Licencia Pública de Mozilla, versión 2.0.",
    ],
    "cc_by": [
        "Licensed under CC BY 4.0.",
        "This work is CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Dieses Werk ist lizenziert unter einer Creative Commons Namensnennung 4.0 International Lizenz.",
        "Cette œuvre est mise à disposition selon les termes de la licence Creative Commons Attribution 4.0 International.",
        "Esta obra está bajo una licencia Creative Commons Atribución 4.0 Internacional.",
    ],
    "cc_by_sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Dieses Werk ist lizenziert unter einer Creative Commons Namensnennung - Weitergabe unter gleichen Bedingungen 4.0 International Lizenz.",
        "Cette œuvre est mise à disposition selon les termes de la licence Creative Commons Attribution - Partage dans les mêmes conditions 4.0 International.",
        "Esta obra está bajo una licencia Creative Commons Atribución-CompartirIgual 4.0 Internacional.",
    ],
    "cc_by_nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Dieses Werk ist lizenziert unter einer Creative Commons Namensnennung - Nicht kommerziell 4.0 International Lizenz.",
        "Cette œuvre est mise à disposition selon les termes de la licence Creative Commons Attribution - Pas d'utilisation commerciale 4.0 International.",
        "Esta obra está bajo una licencia Creative Commons Atribución-NoComercial 4.0 Internacional.",
    ],
    "cc_by_nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Dieses Werk ist lizenziert unter einer Creative Commons Namensnennung - Keine Bearbeitungen 4.0 International Lizenz.",
        "Cette œuvre est mise à disposition selon les termes de la licence Creative Commons Attribution - Pas de modification 4.0 International.",
        "Esta obra está bajo una licencia Creative Commons Atribución-SinDerivadas 4.0 Internacional.",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Released under the AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "epl": [
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "public_domain": [
        "This work has been released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights under CC0 1.0.",
        "Dieses Werk ist gemeinfrei.",
        "Cette œuvre est dans le domaine public.",
        "Esta obra es de dominio público.",
    ],
    "all_rights_reserved": [
        "All rights reserved.",
        "Copyright 2020 Example Inc. All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without permission.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Reservados todos los derechos.",
    ],
}
# Talk of licences and rights that grants nothing.
OTHER_TALK = [
    "You need a driving licence to rent a car.", "He lost his license after the accident.",
    "Ask for permission before you enter the room.", "The warranty covers parts and labour for two years.",
    "The court discussed copyright law in general.", "A fishing license costs ten dollars.",
    "Which license should I choose for my project?", "The public domain is an interesting concept.",
    "The city licensed the new restaurant last week.", "Copyright disputes are common in music.",
    "Er hat seine Lizenz als Pilot verloren.", "Das Urheberrecht ist ein weites Feld.", "Il a perdu sa licence de pêche.",
    "Elle prépare une licence de lettres.", "Perdió su licencia de conducir.", "La licencia de obras cuesta cien euros.",
]
#: Every notice has one of these, maybe across the end of a line, so other texts needn't be looked at.
CUE = (
    r"(?i)li[cz]en[scz]|copyright|permission\W+is|redistribut|public\W+domain|rights\W+reserved|rechte\W+vorbehalten|gemeinfrei|urheberrecht"
    r"|\b[AL]?GPL|\b(?:BSD|MPL|EPL|CC0)\b|\bCC\W+BY\b|creative\W+commons"
    r"|droits\W+r.serv|domaine\W+public|derechos\W+reservad|reservados\W+todos|dominio\W+p.blico"
)
#: A notice that is denied grants nothing.
DENIED = re.compile(
    r"(?i)\b(?:not|never|nicht|pas|no)\W+(?:\w+\W+)?(?:licen[sc]ed|released|distributed|lizenziert|veröffentlicht|publi(?:é|ée|cado|cada)|licenciad[oa])\b"
)
UNKNOWN = "unknown"
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)?")
#: A wrapped notice is looked for among so many words on each side of a line, more than any notice above has.
AROUND = 60


def grams(text: str) -> set[str]:
    """Words, pairs and triples of words."""
    w = TOKEN.findall(text.lower())
    return {" ".join(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)}


class Classifier:
    """Logistic regression over the n-grams of notices and other talk."""

    def __init__(self, other: list[str], per_notice: int = 40, seed: int = 0):
        """``other`` are paragraphs of the corpus at hand that hold no notice."""
        rng = np.random.default_rng(seed)
        self.families = [*NOTICES, UNKNOWN]
        self.templates = [(k, grams(t)) for k, texts in NOTICES.items() for t in texts]
        filler = np.array([w for t in other + OTHER_TALK for w in t.split()])

        def vary(text: str) -> str:
            """A notice with some words lost and others around it."""
            w = [x for x in text.split() if rng.random() > 0.08]
            around = lambda: [str(x) for x in rng.choice(filler, rng.integers(0, 8))]
            return " ".join(around() + w + around())

        examples = [(vary(t), k) for k, texts in NOTICES.items() for t in texts for _ in range(per_notice)]
        examples += [(vary(t), UNKNOWN) for t in OTHER_TALK for _ in range(per_notice)] + [(t, UNKNOWN) for t in other]
        sets = [(grams(t), self.families.index(k)) for t, k in examples]
        known = set().union(*(g for _, g in self.templates), *(grams(t) for t in OTHER_TALK))
        self.index = {g: i for i, g in enumerate(sorted(known))}
        x = np.zeros((len(sets), len(self.index) + 1), np.float32)
        for i, (g, _) in enumerate(sets):
            x[i] = self._row(g)
        y = np.eye(len(self.families), dtype=np.float32)[[k for _, k in sets]]
        seen = rng.random(len(sets)) < 0.75
        self.weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
        a, b = x[seen], y[seen]
        for _ in range(300):
            self.weights += 4.0 * (a.T @ (b - self._softmax(a @ self.weights)) / len(a) - 1e-4 * self.weights)
        z = x[~seen] @ self.weights
        loss = lambda t: -np.log((self._softmax(z / t) * y[~seen]).sum(axis=1) + 1e-9).mean()
        self.temperature = min(np.geomspace(0.2, 5, 40), key=loss)

    def _row(self, g: set[str]) -> np.ndarray:
        row = np.zeros(len(self.index) + 1, np.float32)
        at = [self.index[x] for x in g if x in self.index]
        row[at] = 1 / max(1.0, len(at)) ** 0.5
        row[-1] = 1
        return row

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def classify(self, paragraph: str, min_probability: float = 0.5, min_shared: float = 0.6) -> tuple[str, float]:
        """Family and probability; ``unknown`` unless a notice of the family confirms it."""
        g = grams(paragraph)
        p = self._softmax((self._row(g) @ self.weights)[None] / self.temperature)[0]
        k = int(p.argmax())
        family = self.families[k]
        shared = max((len(g & t) / len(t) for f, t in self.templates if f == family), default=0.0)
        sure = family != UNKNOWN and p[k] >= min_probability and shared >= min_shared and not DENIED.search(paragraph)
        return (family, float(p[k])) if sure else (UNKNOWN, float(p[-1]))

    def wrapped(self, lines: list[str], i: int, taken: set[int], min_shared: float = 0.6) -> tuple[int, int, str, float] | None:
        """A notice wrapped over line ``i`` and its neighbours: first line, last line, family, probability.

        Lines without a word and lines in ``taken`` end the search.
        """

        def reach(step: int) -> int:
            at, seen = i, 0
            while seen < AROUND and 0 <= at + step < len(lines) and at + step not in taken and (n := len(TOKEN.findall(lines[at + step]))):
                at, seen = at + step, seen + n
            return at

        first, last = reach(-1), reach(1)
        if first == last:
            return None
        near = grams("\n".join(lines[first : last + 1]))
        likely = sorted(((len(near & t) / len(t), k) for k, (_, t) in enumerate(self.templates)), reverse=True)
        for share, k in likely:
            if share < min_shared:
                break
            t = self.templates[k][1]
            held = lambda a, b, t=t: len(grams("\n".join(lines[a : b + 1])) & t)
            a, b, full = first, last, len(near & t)
            while a < b and held(a + 1, b) == full:
                a += 1
            while a < b and held(a, b - 1) == full:
                b -= 1
            if a <= i <= b:
                family, p = self.classify("\n".join(lines[a : b + 1]), min_shared=min_shared)
                if family != UNKNOWN:
                    return a, b, family, p
        return None

    def notices(self, text: str) -> tuple[list[tuple[int, str, float]], int]:
        """First line, family and probability of each notice, and how many other lines speak of licences."""
        lines = text.split("\n")
        ends = list(accumulate(len(x) + 1 for x in lines))
        cues = sorted({bisect_right(ends, m.start()) for m in re.finditer(CUE, text)})
        found = [(i, *c) for i in cues if (c := self.classify(lines[i]))[0] != UNKNOWN]
        taken = {i for i, _, _ in found}
        rest, spread = [i for i in cues if i not in taken], set()
        for i in rest:
            if i not in taken and (w := self.wrapped(lines, i, taken)):
                found.append((w[0], *w[2:]))
                taken.update(range(w[0], w[1] + 1))
                spread.update(w[:2])
        # What else stands in the paragraph of a wrapped notice belongs to it.
        for step in (-1, 1):
            for i in list(spread):
                while 0 <= i + step < len(lines) and TOKEN.search(lines[i + step]):
                    i += step
                    taken.add(i)
        return sorted(found), sum(i not in taken for i in rest)


def find_licences(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Licence notices of each row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, families`` (found families, sorted), ``notices`` (an array
    of ``paragraph`` number, ``family``, ``probability``) and ``n_unknown``
    (lines that speak of licences but fit no family).  A notice may be wrapped
    over several lines; ``paragraph`` is the first of them.  Null and empty texts have none.  The class of other paragraphs is
    trained on the first lines of at most ``sample_rows`` texts.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    plain = docs.select(F.substring(F.get(lines, 0), 1, 300).alias("line")).where(
        (F.length("line") > 0) & ~F.regexp_like("line", F.lit(CUE))
    )
    # Chosen by hash, so that the order and partitioning of the rows change nothing.
    chosen = plain.distinct().orderBy(F.xxhash64("line"), "line").limit(sample_rows)
    model = Classifier([r.line for r in chosen.collect()])

    def scan(batches):
        for b in batches:
            found, unknown = [], []
            for text in b["text"].to_pylist():
                each, others = model.notices(text) if text else ([], 0)
                found.append([{"paragraph": i, "family": f, "probability": q} for i, f, q in each])
                unknown.append(others)
            families = [sorted({n["family"] for n in x}) for x in found]
            notice = pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(families, pa.list_(pa.string())), pa.array(found, pa.list_(notice)), pa.array(unknown, pa.int64())],
                ["doc_id", "families", "notices", "n_unknown"],
            )

    some = F.when(F.regexp_like("text", F.lit(CUE)), F.col("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", some.alias("text")).mapInArrow(
        scan,
        f"doc_id {kind}, families array<string>, notices array<struct<paragraph:int,family:string,probability:double>>, n_unknown long",
    )


def documents_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licences(read(spark, data_dir, "documents"))
