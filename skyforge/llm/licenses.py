"""Finds licence statements in texts with an ordered set of signatures.

Each signature is a regular expression with a keyword that all its matches contain; it runs
only on texts that contain the keyword.  Exact signatures (an SPDX identifier, a licence's address) rank above titles,
and titles above loose mentions.  Where one detection lies inside another of higher rank, or
inside a longer one of the same rank, only the outer one counts.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyforge.llm.matching import all_spans, given, walk
from skyforge.llm.staging import table

#: SPDX identifier; keyword of the title; title; address (or nothing).  Titles are regular expressions in lower case;
#: a licence whose titles share no keyword has a line for each.
LICENSES = r"""
0BSD; bsd; (zero.clause|0-clause) bsd licen[cs]e; opensource.org/licenses/0bsd
AFL-3.0; academic; academic free licen[cs]e,? (version |v\.? ?)?3(\.0)?; opensource.org/licenses/afl-3.0
AGPL-3.0; affero; (gnu )?affero general public licen[cs]e,? (as published [^.]{0,80})?(version |v\.? ?)?3(\.0)?; gnu.org/licenses/agpl
Apache-1.1; apache; apache (software )?licen[cs]e,? (version |v\.? ?)?1\.1; apache.org/licenses/license-1.1
Apache-2.0; apache; apache (software )?licen[cs]e,? (version |v\.? ?)?2(\.0)?; apache.org/licenses/license-2.0
APSL-2.0; apple; apple public source licen[cs]e,? (version |v\.? ?)?2(\.0)?; opensource.apple.com/apsl
Artistic-1.0; artistic; artistic licen[cs]e,? (version |v\.? ?)?1(\.0)?; opensource.org/licenses/artistic-1.0
Artistic-2.0; artistic; artistic licen[cs]e,? (version |v\.? ?)?2(\.0)?; opensource.org/licenses/artistic-2.0
BlueOak-1.0.0; blue oak; blue oak model licen[cs]e( 1(\.0)*)?; blueoakcouncil.org/license/1.0.0
BSD-1-Clause; bsd; (1|one).clause bsd licen[cs]e; opensource.org/license/bsd-1-clause
BSD-2-Clause; clause; (?<![a-z])(2|two).clause (bsd )?licen[cs]e; opensource.org/licenses/bsd-2-clause
BSD-2-Clause; simplified; (?<![a-z])simplified (bsd )?licen[cs]e; opensource.org/licenses/bsd-2-clause
BSD-2-Clause; freebsd; (?<![a-z])freebsd (bsd )?licen[cs]e; opensource.org/licenses/bsd-2-clause
BSD-3-Clause; bsd; (3.clause|three.clause|new|modified|revised) bsd licen[cs]e; opensource.org/licenses/bsd-3-clause
BSD-4-Clause; bsd; (4.clause|four.clause|original) bsd licen[cs]e; spdx.org/licenses/bsd-4-clause
BSL-1.0; boost; boost software licen[cs]e,? ?-? ?(version |v\.? ?)?1(\.0)?; boost.org/license_1_0
BUSL-1.1; business; business source licen[cs]e,? (version |v\.? ?)?1\.1; mariadb.com/bsl11
CC0-1.0; cc0; cc0 (1\.0|universal|public domain dedication); creativecommons.org/publicdomain/zero/1.0
CDDL-1.0; distribution; common development and distribution licen[cs]e,? \(?(cddl\)?,? )?(version |v\.? ?)?1\.0; opensource.org/licenses/cddl-1.0
CDDL-1.1; distribution; common development and distribution licen[cs]e,? \(?(cddl\)?,? )?(version |v\.? ?)?1\.1; glassfish.dev.java.net/public/cddl+gpl_1_1
CDLA-Permissive-2.0; community data; community data licen[cs]e agreement ?-? ?permissive( -)?,? (version |v\.? ?)?2(\.0)?; cdla.dev/permissive-2-0
CDLA-Sharing-1.0; community data; community data licen[cs]e agreement ?-? ?sharing( -)?,? (version |v\.? ?)?1(\.0)?; cdla.dev/sharing-1-0
CECILL-2.1; cecill; cecill free software licen[cs]e agreement,? (version |v\.? ?)?2\.1; cecill.info/licences/licence_cecill_v2.1
CPAL-1.0; attribution; common public attribution licen[cs]e,? (version |v\.? ?)?1(\.0)?; opensource.org/licenses/cpal-1.0
CPL-1.0; common public; common public licen[cs]e,? (version |v\.? ?)?1(\.0)?; opensource.org/licenses/cpl1.0
ECL-2.0; educational; educational community licen[cs]e,? (version |v\.? ?)?2(\.0)?; opensource.org/licenses/ecl-2.0
Elastic-2.0; elastic; elastic licen[cs]e,? (version |v\.? ?)?2(\.0)?; elastic.co/licensing/elastic-license
EPL-1.0; eclipse; eclipse public licen[cs]e,? ?-? ?(version |v\.? ?)?1(\.0)?; eclipse.org/legal/epl-v10
EPL-2.0; eclipse; eclipse public licen[cs]e,? ?-? ?(version |v\.? ?)?2(\.0)?; eclipse.org/legal/epl-2.0
EUPL-1.1; european; european union public licen[cs]e,? (version |v\.? ?)?1\.1; opensource.org/licenses/eupl-1.1
EUPL-1.2; european; european union public licen[cs]e,? (version |v\.? ?)?1\.2; joinup.ec.europa.eu/software/page/eupl
FTL; freetype; (the )?freetype project licen[cs]e; freetype.org/license
GFDL-1.2; documentation; (gnu )?free documentation licen[cs]e,? (version |v\.? ?)?1\.2; gnu.org/licenses/fdl-1.2
GFDL-1.3; documentation; (gnu )?free documentation licen[cs]e,? (version |v\.? ?)?1\.3; gnu.org/licenses/fdl-1.3
GPL-1.0; general public; (gnu )?general public licen[cs]e,? (as published [^.]{0,80})?(version |v\.? ?)?1(\.0)?; gnu.org/licenses/old-licenses/gpl-1.0
GPL-2.0; general public; (gnu )?general public licen[cs]e,? (as published [^.]{0,80})?(version |v\.? ?)?2(\.0)?; gnu.org/licenses/old-licenses/gpl-2.0
GPL-3.0; general public; (gnu )?general public licen[cs]e,? (as published [^.]{0,80})?(version |v\.? ?)?3(\.0)?; gnu.org/licenses/gpl-3.0
HPND; historical permission; historical permission notice and disclaimer; opensource.org/licenses/hpnd
ICU; icu; icu licen[cs]e; source.icu-project.org/repos/icu
IPL-1.0; ibm; ibm public licen[cs]e,? (version |v\.? ?)?1(\.0)?; opensource.org/licenses/ipl-1.0
ISC; isc; (the )?isc licen[cs]e; opensource.org/licenses/isc
JSON; json; (the )?json licen[cs]e; json.org/license
LGPL-2.0; library general; (gnu )?library general public licen[cs]e,? (as published [^.]{0,80})?(version |v\.? ?)?2(\.0)?; gnu.org/licenses/old-licenses/lgpl-2.0
LGPL-2.1; lesser; (gnu )?lesser general public licen[cs]e,? (as published [^.]{0,80})?(version |v\.? ?)?2\.1; gnu.org/licenses/old-licenses/lgpl-2.1
LGPL-3.0; lesser; (gnu )?lesser general public licen[cs]e,? (as published [^.]{0,80})?(version |v\.? ?)?3(\.0)?; gnu.org/licenses/lgpl-3.0
LPPL-1.3c; latex; latex project public licen[cs]e,? (version |v\.? ?)?1\.3c?; latex-project.org/lppl
MIT; mit; (the )?mit licen[cs]e; opensource.org/licenses/mit
MIT; expat; (?<![a-z])(the )?expat licen[cs]e; opensource.org/licenses/mit
MIT-0; no attribution; mit no attribution( licen[cs]e)?; opensource.org/licenses/mit-0
MPL-1.0; mozilla; mozilla public licen[cs]e,? (version |v\.? ?)?1\.0; opensource.org/licenses/mpl-1.0
MPL-1.1; mozilla; mozilla public licen[cs]e,? (version |v\.? ?)?1\.1; mozilla.org/mpl/1.1
MPL-2.0; mozilla; mozilla public licen[cs]e,? (version |v\.? ?)?2(\.0)?; mozilla.org/mpl/2.0
MS-PL; microsoft; microsoft public licen[cs]e; opensource.org/licenses/ms-pl
MS-RL; microsoft; microsoft reciprocal licen[cs]e; opensource.org/licenses/ms-rl
MulanPSL-2.0; mulan; mulan permissive software licen[cs]e,? (version |v\.? ?)?2(\.0)?; license.coscl.org.cn/mulanpsl2
NCSA; illinois; university of illinois[^.]{0,12} open source licen[cs]e; opensource.org/licenses/ncsa
NPL-1.1; netscape; netscape public licen[cs]e,? (version |v\.? ?)?1\.1; mozilla.org/mpl/npl/1.1
ODbL-1.0; database; open (data commons open )?database licen[cs]e; opendatacommons.org/licenses/odbl
ODC-By-1.0; attribution; open data commons attribution licen[cs]e; opendatacommons.org/licenses/by
OFL-1.1; font; (sil )?open font licen[cs]e,? (version |v\.? ?)?1\.1; scripts.sil.org/ofl
OGL-UK-3.0; government; open government licen[cs]e,? (version |v\.? ?)?3(\.0)?; nationalarchives.gov.uk/doc/open-government-licence/version/3
OpenSSL; openssl; openssl licen[cs]e; openssl.org/source/license
OSL-3.0; open software; open software licen[cs]e,? (version |v\.? ?)?3(\.0)?; opensource.org/licenses/osl-3.0
PDDL-1.0; dedication; (open data commons )?public domain dedication (and|&) licen[cs]e; opendatacommons.org/licenses/pddl
PHP-3.01; php; php licen[cs]e,? (version |v\.? ?)?3\.01; php.net/license/3_01
PostgreSQL; postgresql; postgresql licen[cs]e; postgresql.org/about/licence
PSF-2.0; python; python software foundation licen[cs]e( (version |v\.? ?)?2(\.0)?)?; docs.python.org/3/license
QPL-1.0; public; q public licen[cs]e,? (version |v\.? ?)?1(\.0)?; opensource.org/licenses/qpl-1.0
Ruby; ruby; ruby licen[cs]e; ruby-lang.org/en/license
SSPL-1.0; server side; server side public licen[cs]e( (version |v\.? ?)?1(\.0)?)?; mongodb.com/licensing/server-side-public-license
Unlicense; unlicense; (the )?unlicense; unlicense.org
UPL-1.0; universal; universal permissive licen[cs]e,? (version |v\.? ?)?1(\.0)?; oss.oracle.com/licenses/upl
Vim; vim; vim licen[cs]e; vimdoc.sourceforge.net/htmldoc/uganda
W3C; w3c; w3c software (notice and )?licen[cs]e; w3.org/consortium/legal/2015/copyright-software
WTFPL; what; do what the [a-z*]+ you want to public licen[cs]e; wtfpl.net
Zlib; zlib; zlib(/libpng)? licen[cs]e; zlib.net/zlib_license
ZPL-2.1; zope; zope public licen[cs]e,? (version |v\.? ?)?2\.1; opensource.org/licenses/zpl-2.1
"""
#: Creative Commons kinds: how each is spelled out after "attribution".
COMMONS = {"BY": "", "BY-SA": "share ?alike", "BY-ND": "no ?deriv(ative)?s?", "BY-NC": "non ?-?commercial",
           "BY-NC-SA": "non ?-?commercial.share ?alike", "BY-NC-ND": "non ?-?commercial.no ?deriv(ative)?s?"}
COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
#: Statements of terms that name no licence: label, keyword, expression.
PHRASES = (
    ("permissive", "permission is hereby granted", r"permission is hereby granted,? free of charge"),
    ("permissive", "redistribution and use", r"redistribution and use in source and binary forms"),
    ("permissive", "warrant", r"provided [\"'“]?as is[\"'”]?,? without (express or implied )?warrant(y|ies)"),
    ("public-domain", "public domain", r"(released|placed|dedicated)( in)?to the public domain"),
    ("proprietary", "confidential", r"confidential and proprietary( information)?"),
    ("proprietary", "unauthori", r"unauthori[sz]ed (copying|use|distribution|reproduction)[^.]{0,60} prohibited"),
    ("proprietary", "written permission", r"without (the )?(prior|express) written permission"),
    ("notice", "copyright", r"copyright (\(c\)|©)? ?(19|20)[0-9][0-9]"),
    ("notice", "under", r"(licen[cs]ed|released|distributed) under"),
)
EXACT, TITLE, LOOSE = 3, 2, 1
HIT = "struct<label: string, rank: int, start: bigint, end: bigint>"
CONFIDENCE = {EXACT: 1.0, TITLE: 0.9, LOOSE: 0.5}

#: Labels of phrases that are found as successive words.
WORD_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Every detection contains one of these; a text without them has none.
ANCHORS = ("licen", "copyright", "spdx", "://", "public", "warrant", "permission", "redistribution", "confidential",
           "unauthori", "attribution", "cc", "reserved", "under")
#: What may not follow an identifier; a full stop may, if it ends the sentence.
IDENTIFIER_END = r"(?![\w-]|\.\w)"


def signatures() -> list[tuple[str, int, str, str]]:
    """All signatures: label, rank, keyword, expression over lower-case text."""
    out = []
    for line in LICENSES.strip().split("\n"):
        label, keyword, title, address = (part.strip() for part in line.split(";"))
        out += [(label, EXACT, "spdx", rf"spdx-licen[cs]e-identifier:\s*{re.escape(label.lower())}(-only|-or-later)?{IDENTIFIER_END}"),
                (label, EXACT, "://", rf"://(www\.)?{re.escape(address)}"), (label, TITLE, keyword, rf"{'(?<![a-z])' * (len(keyword) < 5)}{title}(?![\w]|\.[0-9])"),
                *[(label, TITLE, label.lower(), rf"{lead}( the| a)?:? {re.escape(label.lower())}{IDENTIFIER_END}")
                  for lead in ("licen[cs]ed?", "under")]]
    for kind, spelled in COMMONS.items():
        for version in COMMONS_VERSIONS:
            label, at = f"CC-{kind}-{version}", re.escape(version)
            short = kind.lower().replace("-", "[- ]")
            out += [(label, EXACT, "spdx", rf"spdx-licen[cs]e-identifier:\s*{re.escape(label.lower())}(?![\w-])"),
                    (label, EXACT, "://", rf"://(www\.)?creativecommons\.org/licenses/{kind.lower()}/{at}"),
                    (label, TITLE, "cc", rf"cc[- ]{short}[- ]{at}(?![0-9])"),
                    (label, TITLE, "attribution", rf"attribution[- ]{spelled}{'[- ]' if spelled else ''}{at}(?![0-9])")]
    return list(dict.fromkeys(out)) + [(label, LOOSE, keyword, pattern) for label, keyword, pattern in PHRASES]


def _rules() -> Column:
    """The signatures, grouped by an anchor that all their matches contain: in the keyword, or else ``under`` or ``licen``."""
    groups: dict[str, list[Column]] = {anchor: [] for anchor in ANCHORS}
    for label, rank, keyword, pattern in signatures():
        anchor = next((a for a in ANCHORS if a in keyword), "under" if pattern.startswith("under") else "licen")
        groups[anchor].append(F.struct(F.lit(label).alias("label"), F.lit(rank).alias("rank"),
                                       F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern")))
    return F.array(*[F.struct(F.lit(anchor).alias("anchor"), F.array(*rules).alias("rules"))
                     for anchor, rules in groups.items() if rules])


def _outermost(hits: Column) -> Column:
    """Detections that lie in no other of higher rank, nor in a longer or earlier listed one of the same rank."""
    ranks = sorted(CONFIDENCE, reverse=True)
    # whatever contains a detection comes before it; per rank, the farthest end so far and the first start with it
    ordered = F.array_sort(F.transform(hits, lambda x: F.struct(
        x["start"].alias("start"), (-x["end"]).alias("before"), (-x["rank"]).alias("below"), x.alias("hit"))))

    def add(far: Column, x: Column) -> Column:
        own = F.struct((-x["before"]).alias("end"), (-x["start"]).alias("start"))
        hidden = lambda rank: F.when(-x["below"] < rank, far[f"r{rank}"]["end"] >= own["end"]).when(
            -x["below"] == rank, far[f"r{rank}"] > own).otherwise(False)
        return F.struct(F.struct(*[F.when(-x["below"] == rank, F.greatest(far[f"r{rank}"], own)).otherwise(
            far[f"r{rank}"]).alias(f"r{rank}") for rank in ranks]).alias("at"),
            F.when(~reduce(Column.__or__, [hidden(rank) for rank in ranks]), x["hit"]).alias("item"))

    least = F.struct(F.lit(-1).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("start"))
    far = ", ".join(f"r{rank}: struct<end: bigint, start: bigint>" for rank in ranks)
    return walk(ordered, F.struct(*[least.alias(f"r{rank}") for rank in ranks]), add, f"struct<{far}>", HIT)["items"]


def license_detections(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``carry``, or all), ``n_words``, ``phrases`` and ``detections`` for each row of ``docs``.

    ``phrases``: the places of a few fixed phrases, as ``label`` and index of the first ``word``.
    ``detections``: what the signatures found, as ``label, rank, start, end`` in characters, after
    suppression of those inside others.  NULL and empty texts have none of either.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.struct("*")
    value = F.coalesce(F.col(text), F.lit(""))
    # other texts are not looked at again
    hinted = reduce(Column.__or__, [F.contains("low", F.lit(anchor)) for anchor in ANCHORS])
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def places(words: Column, phrase: str, label: str) -> Column:
        first, *rest = phrase.split(" ")
        starts = F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())
        follow = lambda i: reduce(Column.__and__, [F.coalesce(F.get(words, i + k) == word, F.lit(False))
                                                   for k, word in enumerate(rest, 1)])
        return F.transform(F.filter(starts, follow), lambda i: F.struct(
            F.lit(label).alias("label"), i.cast("bigint").alias("word")))

    def found(low: Column) -> Column:
        present = F.filter(_rules(), lambda group: F.contains(low, group["anchor"]))
        gated = F.filter(F.flatten(F.transform(present, lambda group: group["rules"])),
                         lambda rule: F.contains(low, rule["keyword"]))
        return F.flatten(F.transform(gated, lambda rule: F.transform(all_spans(low, rule["pattern"]), lambda s: F.struct(
            rule["label"].alias("label"), rule["rank"].alias("rank"), s["start"].alias("start"), s["end"].alias("end")))))

    phrases = given(F.array_remove(F.split(lowered, NO_WORD), ""),
                    lambda words: F.concat(*[places(words, p, l) for p, l in WORD_PHRASES.items()]))
    detections = given(F.col("low"), lambda low: given(found(low), _outermost))
    nothing = lambda fields: F.expr(f"cast(array() as array<struct<{fields}>>)")
    found_both = F.when(hinted, F.struct(phrases.alias("phrases"), detections.alias("detections")))
    texts = docs.select(row.alias("row"), value.alias("text")).select("*", F.lower("text").alias("low"))
    return texts.select(
        "row", F.size(F.array_remove(F.split("text", NO_WORD), "")).cast("bigint").alias("n_words"),
        given(found_both, lambda both: F.struct(
            F.coalesce(both["phrases"], nothing("label: string, word: bigint")).alias("phrases"),
            F.coalesce(both["detections"], nothing("label: string, rank: int, start: bigint, end: bigint"))
            .alias("detections"))).alias("found")).select("row", "n_words", "found.phrases", "found.detections")


def document_licenses(spark, base_dir: str) -> DataFrame:
    """Licence labels of all ``documents``, with the places of the most common phrases and a confidence."""
    found = license_detections(table(spark, base_dir, "documents"), carry=["doc_id"])
    names = F.transform("phrases", lambda p: p["label"])
    places = F.transform("phrases", lambda p: p["word"])
    more = F.coalesce(F.transform("detections", lambda d: d["label"]), F.expr("cast(array() as array<string>)"))
    ranked = F.coalesce(F.array_max(F.transform("detections", lambda d: d["rank"])), F.lit(0))
    score = F.greatest(F.when(F.size("phrases") > 0, 0.5).otherwise(0.0),
                       *[F.when(ranked == rank, value).otherwise(0.0) for rank, value in CONFIDENCE.items()])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("row.doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        listed(names).alias("base_labels"), listed(F.concat(names, more)).alias("labels"),
                        score.alias("score"))
