"""Licence notices in documents: a trained paragraph classifier, confirmed against notice templates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least chance of a family, and least share of a template's word pairs that its paragraph must hold.
LEAST_CHANCE, LEAST_OVERLAP = 0.5, 0.5

#: Customary notices of each licence family.
TEMPLATES = {
    "Apache": ["Licensed under the Apache License, Version 2.0", "released under the Apache License 2.0",
               "distributed under the terms of the Apache Software License", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "licensed under the MIT license", "this project is MIT licensed",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"],
    "BSD": ["licensed under the BSD License", "distributed under the 3-clause BSD license", "BSD 2-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "GPL": ["licensed under the GNU General Public License, version 3", "GNU GPL v3", "GNU GPL version 2 or later",
            "redistribute it and/or modify it under the terms of the GNU General Public License",
            "released under the GPL license", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": ["under the terms of the GNU Lesser General Public License", "licensed under the LGPL version 2.1",
             "SPDX-License-Identifier: LGPL-2.1"],
    "AGPL": ["under the terms of the GNU Affero General Public License", "licensed under the AGPL version 3",
             "SPDX-License-Identifier: AGPL-3.0"],
    "MPL": ["subject to the terms of the Mozilla Public License, v. 2.0", "licensed under the MPL 2.0",
            "SPDX-License-Identifier: MPL-2.0"],
    "CC BY": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0", "under the Creative Commons Attribution-ShareAlike License"],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0", "under a Creative Commons Attribution-NonCommercial License"],
    "CC BY-ND": ["Licensed under CC BY-ND 4.0", "under a Creative Commons Attribution-NoDerivatives License"],
    "CC0": ["CC0 1.0 Universal", "dedicated to the public domain under CC0", "released into the public domain"],
}

#: Sentences that share words with notices without stating a licence.
OTHERS = ["All rights reserved", "you need a license to drive a car in this state", "the terms of the agreement",
          "the general public was not admitted", "this project is under way", "a copy of this letter",
          "the software was released under pressure", "licensed under state law", "subject to the terms of the contract",
          "free of charge", "under the terms of the treaty", "distributed under the table", "version 2 of the report",
          "any person obtaining a permit", "the driver license office", "this work is under review",
          "the apache people", "students at mit", "creative commons room", "the public domain is large",
          "the birds were released into the wild", "released into the public eye", "dedicated to the public good",
          "version 2 or later is needed", "version 3 or later", "the film was released under the title",
          "released under the 2.0 version", "this project is funded by the state", "a copy of this software",
          "free of charge, to any person", "with or without modification", "modify it under the terms of the contract"]


def pairs(text: str) -> set[str]:
    """Neighbouring words, A-Z as a-z, without punctuation, a start mark before the first."""
    words = ["^", *re.findall(r"[a-z0-9]+", text.lower())]
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


class NoticeClassifier:
    """Logistic regression over word pairs, with a class for paragraphs that state no known licence."""

    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.families = ["", *TEMPLATES]
        self.templates = {family: [pairs(t) - {p for p in pairs(t) if p[0] == "^"} for t in texts]
                          for family, texts in TEMPLATES.items()}
        known = sorted({p for texts in self.templates.values() for t in texts for p in t})
        self.index = {pair: i for i, pair in enumerate(known)}
        samples = [(text, label) for label, family in enumerate(self.families)
                   for text in (TEMPLATES[family] if family else OTHERS)]
        rows, labels = [], []
        for text, label in samples * 40:
            row = self._row(text)
            row[random.random(len(row)) < 0.2] = 0
            rows.append(row)
            labels.append(label if row.any() else 0)
        held = random.random(len(rows)) < 0.25
        x, y = np.array(rows), np.eye(len(self.families))[labels]
        self.weights, self.bias = np.zeros((len(known), len(self.families))), np.zeros(len(self.families))
        self.heat = 1.0
        for _ in range(400):
            error = (self._chances(x[~held]) - y[~held]) / (~held).sum()
            self.weights -= 8 * (x[~held].T @ error + 1e-5 * self.weights)
            self.bias -= 8 * error.sum(0)
        # Chances are calibrated on samples the weights haven't seen: the heat with the least surprise is kept.
        surprise = {}
        for heat in np.geomspace(0.25, 4, 33).tolist():
            self.heat = heat
            surprise[heat] = -np.log((self._chances(x[held]) * y[held]).sum(1) + 1e-12).mean()
        self.heat = min(surprise, key=surprise.__getitem__)

    def _row(self, text: str) -> np.ndarray:
        row = np.zeros(len(self.index))
        row[[self.index[p] for p in pairs(text) if p in self.index]] = 1
        return row

    def _chances(self, rows: np.ndarray) -> np.ndarray:
        scores = (rows @ self.weights + self.bias) / self.heat
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, chance and template overlap; None if no licence is stated or no template confirms it."""
        held = pairs(paragraph) & self.index.keys()
        # Most paragraphs are far from every template, which is cheaper to see than their chances.
        if not held or all(len(held & t) < LEAST_OVERLAP * len(t) for found in self.templates.values() for t in found):
            return None
        row = np.zeros((1, len(self.index)))
        row[0, [self.index[p] for p in held]] = 1
        chances = self._chances(row)[0]
        best = int(chances.argmax())
        if not best or chances[best] < LEAST_CHANCE:
            return None
        family = self.families[best]
        overlap = max(len(held & template) / len(template) for template in self.templates[family])
        return (family, float(chances[best]), overlap) if overlap >= LEAST_OVERLAP else None


@cache
def notice_classifier() -> NoticeClassifier:
    """The trained classifier; training takes about a second and always gives the same weights."""
    return NoticeClassifier()


def notices(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph, family, chance, overlap and text of every licence notice.

    Paragraphs are the lines of the whole text, counted from 0; all of them
    are classified.  Notices of rows without an id have a null doc_id.  Null
    and empty texts have no notices; extra columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    model = docs.sparkSession.sparkContext.broadcast(notice_classifier())
    kinds = {"paragraph": pa.int32(), "family": pa.string(), "chance": pa.float64(), "overlap": pa.float64(),
             "text": pa.string()}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for at, line in enumerate((text or "").split("\n")):
                    if notice := model.value.classify(line):
                        rows.append(row)
                        found.append((at, *notice, line.strip()))
            columns = [pa.array([f[i] for f in found], of) for i, of in enumerate(kinds.values())]
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *kinds])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        work, f"doc_id {kind}, paragraph int, family string, chance double, overlap double, text string")
