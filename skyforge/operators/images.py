"""Image-table operators: resolve requests to files, decode, detect faces, annotate.

Per-image work (PNG decoding, detection, drawing, encoding) runs in
``mapInPandas`` tasks over Arrow batches; the detector is built once per task.
Everything around it - request parsing, de-duplication, joins, statuses - is
DataFrame code.  Files are processed once per distinct path, and the results
are joined back to however many requests name them.
"""

from __future__ import annotations

import base64

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import skyforge
from skyforge.functions import faces, png
from skyforge.functions.columns import one_line_base64, strip_unicode, utf8_text
from skyforge.operators.joins import skew_aware_join
from skyforge.operators.ordering import materialize

# The per-image helpers travel to the Python workers inside the task closures, so
# executors need no separate installation of this package.
cloudpickle.register_pickle_by_value(skyforge)

DECODED_SCHEMA = ("path string, height int, width int, channels int, blue int, green int, red int, "
                  "error string")
FACES_SCHEMA = ("path string, height int, width int, n_faces int, "
                "boxes array<struct<x:int,y:int,w:int,h:int>>, error string")
ANNOTATED_SCHEMA = "path string, height int, width int, n_faces int, body string, error string"


def dedup_requests(requests: DataFrame, key: str = "request_id", count_col: str | None = None) -> DataFrame:
    """One row per request id; redelivered copies are identical rows, so any copy stands for all."""
    others = [c for c in requests.columns if c != key]
    aggs = [F.any_value(c).alias(c) for c in others]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return requests.groupBy(key).agg(*aggs)


def located_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with location and outcome, written once to the shared checkpoint folder.

    Several later steps read them (the heavy-path count, the salted join, the
    referenced-file filter), so they are de-duplicated and parsed only once.
    """
    return materialize(request_locations(dedup_requests(requests)))


def request_locations(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``location`` and ``outcome`` to request rows.

    location: the body decoded as UTF-8, surrounding Unicode white space removed,
    then one leading 'file://' removed; NULL for a NULL or non-UTF-8 body.
    outcome (before any file lookup): null_body, not_utf8, empty, remote or
    candidate (a local path still to be looked up).
    """
    text = utf8_text(F.col(body))
    stripped = strip_unicode(text)
    location = F.regexp_replace(stripped, "^file://", "")
    out = requests.withColumn("location", location)
    outcome = (F.when(F.col(body).isNull(), F.lit("null_body"))
                .when(F.col("location").isNull(), F.lit("not_utf8"))
                .when(F.col("location") == F.lit(""), F.lit("empty"))
                .when(F.col("location").rlike("^https?://"), F.lit("remote"))
                .otherwise(F.lit("candidate")))
    return out.withColumn("outcome", outcome)


def load_images(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each distinct request to a stored file: (request_id, location, outcome, content, length).

    outcome is null_body, not_utf8, empty, remote (never fetched), not_found or
    found; content and length are set only when found.  The path join is
    skew-aware: a path named by a large share of requests is salted so its
    requests spread over many tasks.
    """
    located = located_requests(requests).select("request_id", "location", "outcome")
    candidate = located.withColumn("__key", F.when(F.col("outcome") == "candidate", F.col("location")))
    right = files.select(F.col("path").alias("__path"), "content", "length")
    joined = skew_aware_join(candidate, right, "__key", "__path", "left", salt_source="request_id")
    outcome = (F.when(F.col("outcome") != "candidate", F.col("outcome"))
                .when(F.col("__path").isNull(), F.lit("not_found"))
                .otherwise(F.lit("found")))
    found = F.col("__path").isNotNull()
    return joined.select("request_id", "location", outcome.alias("outcome"),
                         F.when(found, F.col("content")).alias("content"),
                         F.when(found, F.col("length")).alias("length"))


# ----------------------------------------------------------------------------
# Per-file work in Python tasks


def _decode_batches(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                h, w, channels, bgr = png.decode(bytes(content) if content is not None else None)
                b, g, r = (int(v) for v in bgr[0, 0])
                rows.append((path, h, w, channels, b, g, r, None))
            except png.PngError as exc:
                rows.append((path, None, None, None, None, None, None, str(exc) or "undecodable image"))
        yield pd.DataFrame(rows, columns=["path", "height", "width", "channels", "blue", "green", "red", "error"])


def decode_images(files: DataFrame) -> DataFrame:
    """Decode every stored file to 3-channel BGR: size, channels in the file and the top-left pixel.

    Files that are not complete, valid PNGs (empty, truncated, text) keep their
    row with NULL measurements and an error message.
    """
    return files.select("path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)


def _detector_factory(scale_factor: float, min_neighbors: int, detector):
    if detector is not None:
        return lambda: detector
    return lambda: faces.load_detector(scale_factor, min_neighbors)


def detect_faces(files: DataFrame, scale_factor: float = 1.1, min_neighbors: int = 5, detector=None) -> DataFrame:
    """Faces per stored image: (path, height, width, n_faces, boxes, error).

    The detector is built once per task.  Undecodable files, and images on which
    the detector itself fails, get an error and no count; a missing detector
    library fails the job rather than the row.
    """
    make = _detector_factory(scale_factor, min_neighbors, detector)

    def run(batches):
        det = make()
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    h, w, _, bgr = png.decode(bytes(content) if content is not None else None)
                    found = det(faces.to_gray(bgr))
                except png.PngError as exc:
                    rows.append((path, None, None, None, None, str(exc)))
                    continue
                except faces.DetectorUnavailable:
                    raise
                except Exception as exc:
                    rows.append((path, h, w, None, None, f"face detection failed: {exc}"))
                    continue
                boxes = [dict(x=int(x), y=int(y), w=int(bw), h=int(bh)) for x, y, bw, bh in found]
                rows.append((path, h, w, len(boxes), boxes, None))
            yield pd.DataFrame(rows, columns=["path", "height", "width", "n_faces", "boxes", "error"])

    return files.select("path", "content").mapInPandas(run, FACES_SCHEMA)


def annotate(files: DataFrame, scale_factor: float = 1.1, min_neighbors: int = 5, detector=None,
             color=(0, 255, 0), thickness: int = 2) -> DataFrame:
    """Outline detected faces and export each image as one-line Base64 PNG.

    Rows (path, height, width, n_faces, body, error); undecodable files and
    images whose detection or encoding fails get an error and NULL body (their
    requests answer 500); a missing detector library fails the job.  ``color``
    is BGR (default green).
    """
    make = _detector_factory(scale_factor, min_neighbors, detector)

    def run(batches):
        det = make()
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    h, w, _, bgr = png.decode(bytes(content) if content is not None else None)
                except png.PngError as exc:
                    rows.append((path, None, None, None, None, str(exc)))
                    continue
                try:
                    boxes = det(faces.to_gray(bgr))
                    drawn = png.draw_boxes(bgr, boxes, color, thickness)
                    body = base64.b64encode(png.encode(drawn)).decode("ascii")
                except faces.DetectorUnavailable:
                    raise
                except Exception as exc:
                    rows.append((path, h, w, None, None, f"annotation failed: {exc}"))
                    continue
                rows.append((path, h, w, len(boxes), body, None))
            yield pd.DataFrame(rows, columns=["path", "height", "width", "n_faces", "body", "error"])

    return files.select("path", "content").mapInPandas(run, ANNOTATED_SCHEMA)


def base64_export(files: DataFrame) -> DataFrame:
    """Each file's bytes as one unbroken line of standard Base64: (path, body, n_chars)."""
    body = one_line_base64(F.col("content"))
    return files.select("path", body.alias("body")).withColumn("n_chars", F.length("body").cast("bigint"))


# ----------------------------------------------------------------------------
# Request answering


def referenced_files(files: DataFrame, located: DataFrame) -> DataFrame:
    """Only the stored files some request names (a semi-join on distinct locations)."""
    wanted = located.filter(F.col("outcome") == "candidate").select(F.col("location").alias("path")).distinct()
    return files.join(wanted, "path", "left_semi")


def request_statuses(located: DataFrame, per_file: DataFrame) -> DataFrame:
    """Attach per-file results to requests and derive the response status.

    ``per_file`` has path plus result columns and ``error`` (NULL when the file
    decoded).  500: NULL or non-UTF-8 body, remote location, unknown path or an
    undecodable file; 400: empty location; 200 otherwise.  Request bodies are
    not carried through the join; the parsed location stands for them.
    """
    slim = located.drop("body", "source")
    candidate = slim.withColumn("__key", F.when(F.col("outcome") == "candidate", F.col("location")))
    right = per_file.withColumnRenamed("path", "__path").withColumnRenamed("error", "__file_error")
    joined = skew_aware_join(candidate, right, "__key", "__path", "left", salt_source="request_id")
    outcome = (F.when(F.col("outcome") != "candidate", F.col("outcome"))
                .when(F.col("__path").isNull(), F.lit("not_found"))
                .when(F.col("__file_error").isNotNull(), F.lit("undecodable"))
                .otherwise(F.lit("ok")))
    joined = joined.withColumn("outcome", outcome)
    status = (F.when(F.col("outcome") == "ok", F.lit(200))
               .when(F.col("outcome") == "empty", F.lit(400))
               .otherwise(F.lit(500))).cast("int")
    messages = {
        "null_body": "request body is missing",
        "not_utf8": "request body is not valid UTF-8",
        "empty": "no image location was given in the request",
        "remote": "remote image locations are not fetched",
        "not_found": "no stored image at this location",
    }
    error = F.lit(None).cast("string")
    for key, text in messages.items():
        error = F.when(F.col("outcome") == key, F.lit(text)).otherwise(error)
    error = F.when(F.col("outcome") == "undecodable",
                   F.concat(F.lit("image could not be processed: "), F.col("__file_error"))).otherwise(error)
    return joined.withColumn("status", status).withColumn("error", error).drop("__key", "__path", "__file_error")


def annotate_requests(requests: DataFrame, files: DataFrame, scale_factor: float = 1.1, min_neighbors: int = 5,
                      detector=None) -> DataFrame:
    """Answer every distinct request: (request_id, location, status, n_faces, body, error).

    Each referenced file is decoded, searched and annotated once; results are
    joined back to all requests naming it.  No request is lost: non-file
    requests keep their row with a 400 or 500 status.
    """
    located = located_requests(requests)
    per_file = annotate(referenced_files(files, located), scale_factor, min_neighbors, detector)
    results = per_file.select("path", "n_faces", F.col("body").alias("__image"), "error")
    answered = request_statuses(located, results)
    ok = F.col("status") == 200
    return answered.select("request_id", "location", "status", F.when(ok, F.col("n_faces")).alias("n_faces"),
                           F.when(ok, F.col("__image")).alias("body"), "error")
