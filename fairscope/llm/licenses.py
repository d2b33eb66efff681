"""Find known licence texts by a digest of their canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings don't matter.  A document is
looked up as a whole and line by line, each as an entire text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known licences and notices: SPDX identifier (or a name), text.
LICENSES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]

# Spellings that count as the same: pattern on lower-case letters and digits between single spaces, replacement.
SPELLINGS = [
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("copyright owner", "copyright holder"),
    ("version", "v"),
]


def plain_lines(text: Column) -> Column:
    """The lines in lower case, letters and digits between single spaces; a copyright line is empty."""
    def plain(line: Column) -> Column:
        notice = (line.contains("copyright") | line.contains("(c)") | line.contains("©")) & line.rlike(r"^\W*(copyright|\(c\)|©)\W*(\(c\)|©|\d{4})")
        return F.when(notice, "").otherwise(F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")))

    return F.transform(F.split(F.lower(text), "\n"), plain)


def whole(lines: Column) -> Column:
    """The plain lines of a text as one."""
    return F.array_join(F.filter(lines, lambda x: x != ""), " ")


def license_digest(form: Column) -> Column:
    """Digest of a plain text in one spelling; null for one without letters and digits."""
    for spelling, same in SPELLINGS:
        form = F.replace(form, F.lit(spelling), F.lit(same))
    return F.when(form != "", F.sha2(form, 256))


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] = LICENSES) -> DataFrame:
    """One row per distinct digest: ``digest``, ``license`` (the first name, if several share a form)."""
    table = spark.createDataFrame(texts, "license string, body string")
    return table.groupBy(license_digest(whole(plain_lines(F.col("body")))).alias("digest")).agg(F.min("license").alias("license")).where("digest is not null")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """A row per text that is a known licence: ``doc_id``, ``line`` (from 1; 0: the whole document),
    ``license``, ``digest``.

    Only ``doc_id`` and ``text`` of ``docs`` are read.  Null and empty texts match nothing; repeated rows
    give repeated results; a null ``doc_id`` stays null.
    """
    lines = F.col("lines")
    texts = F.when(F.size(lines) > 1, F.concat(F.array(whole(lines)), lines)).otherwise(lines)
    units = docs.select("doc_id", plain_lines(F.col("text")).alias("lines")).select("doc_id", F.posexplode(texts).alias("line", "unit"))
    return (units.select("doc_id", "line", license_digest(F.col("unit")).alias("digest"))
            .join(known, "digest").select("doc_id", "line", "license", "digest"))


def license_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every known licence text in the documents."""
    return find_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"), known_licenses(spark))
