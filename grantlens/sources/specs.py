"""Desired-state spec documents: decoding YAML and JSON bodies on the executors.

Each spec file is decoded independently inside ``mapInPandas`` (Arrow batches),
so the corpus is spread over the cluster like any other table.  The decoder
checks the declared field types and emits the document re-encoded as JSON with
the password replaced by a flag; Spark then turns that text into typed columns.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

# Fields of a spec document and the types they must have.
STRING_FIELDS = ["host", "port", "user", "password", "database", "search_path", "environment"]
LIST_FIELDS = ["schemas", "extensions", "grants"]
ROLE_STRING_FIELDS = ["name", "password", "type"]

ROLE_TYPE = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("conn_limit", T.IntegerType()), T.StructField("has_password", T.BooleanType())])

SPEC_FIELDS = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("port", T.StringType()),
    T.StructField("user", T.StringType()), T.StructField("database", T.StringType()),
    T.StructField("schemas", T.ArrayType(T.StringType())),
    T.StructField("roles", T.ArrayType(ROLE_TYPE)),
    T.StructField("extensions", T.ArrayType(T.StringType())),
    T.StructField("grants", T.ArrayType(T.StringType())),
    T.StructField("search_path", T.StringType()), T.StructField("environment", T.StringType()),
    T.StructField("dry_run", T.BooleanType())])

_DECODED = "spec_id string, format string, parse_ok boolean, doc string"

# Ship this module's code with the task so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spec_format(path: str) -> str | None:
    """'yaml' or 'json' from the lower-cased file extension, else None."""
    lower = path.lower()
    if lower.endswith((".yaml", ".yml")):
        return "yaml"
    if lower.endswith(".json"):
        return "json"
    return None


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _str_field(v, numeric_ok: bool = False):
    if v is None:
        return ""
    if isinstance(v, str):
        return v
    if numeric_ok and _is_int(v):
        return str(v)
    raise TypeError("not a string")


def _str_list(v):
    if v is None:
        return []
    if not isinstance(v, list) or not all(isinstance(x, str) for x in v):
        raise TypeError("not a list of strings")
    return v


def decode_spec(body: str, fmt: str) -> dict:
    """Decode one document into the checked, password-free field set.

    Raises ValueError/TypeError (or the parser's error) when the body is not a
    single well-formed document whose top level is a mapping with known fields
    of their declared types.  Unknown fields are ignored.
    """
    if fmt == "json":
        doc = json.loads(body)
    else:
        import yaml
        doc = yaml.safe_load(body)
    if not isinstance(doc, dict):
        raise TypeError("top level is not a mapping")
    out = {f: _str_field(doc.get(f), numeric_ok=(f == "port")) for f in STRING_FIELDS}
    password = out.pop("password")
    del password
    for f in LIST_FIELDS:
        out[f] = _str_list(doc.get(f))
    dry = doc.get("dry_run")
    if dry is not None and not isinstance(dry, bool):
        raise TypeError("dry_run is not a boolean")
    out["dry_run"] = bool(dry) if dry is not None else False
    roles = doc.get("roles")
    if roles is None:
        roles = []
    if not isinstance(roles, list):
        raise TypeError("roles is not a list")
    decoded = []
    for r in roles:
        if not isinstance(r, dict):
            raise TypeError("role is not a mapping")
        name, pw, rtype = (_str_field(r.get(k)) for k in ROLE_STRING_FIELDS)
        limit = r.get("conn_limit")
        if limit is None:
            limit = 0
        if not _is_int(limit) or not -(2 ** 31) <= limit < 2 ** 31:
            raise TypeError("conn_limit is not an integer")
        decoded.append({"name": name, "type": rtype, "conn_limit": limit, "has_password": pw.strip() != ""})
    out["roles"] = decoded
    return out


def _decode_batches(batches):
    for pdf in batches:
        fmts, oks, docs = [], [], []
        for path, body in zip(pdf["path"], pdf["body"]):
            fmt = spec_format(path)
            doc = None
            if fmt is not None and body is not None:
                try:
                    doc = json.dumps(decode_spec(body, fmt))
                except Exception:  # any decoding failure marks the file unreadable
                    doc = None
            fmts.append(fmt)
            oks.append(doc is not None)
            docs.append(doc)
        decoded = pd.DataFrame({"spec_id": pdf["path"], "format": fmts, "parse_ok": oks, "doc": docs})
        yield decoded.assign(modified_ts=pdf["modified_ts"]) if "modified_ts" in pdf else decoded


def spec_folder(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """The files under ``folder`` as ``path, body, modified_ts``, with paths relative to it.

    ``reader`` is ``spark.read`` or ``spark.readStream``.  A file that is not UTF-8 has a null
    body.  A stream takes each file once, also when it arrives with an old modification time.
    """
    files = reader.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary") \
        .option("recursiveFileLookup", "true").option("maxFileAge", "36500d").load(folder)
    # Spark names the files by their full URI; the folder may have been given without the scheme.
    inner = F.regexp_replace("path", "^.*" + re.escape(re.sub("^[a-z0-9]+:/+", "/", folder).rstrip("/") + "/"), "")
    return files.select(inner.alias("path"), F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
                        F.col("modificationTime").alias("modified_ts"))


def spec_scan(spec_files: DataFrame, with_time: bool = False) -> DataFrame:
    """One row per spec file: format, parse_ok and the raw field values (no password).

    ``with_time`` keeps ``modified_ts`` too.
    """
    kept = ["modified_ts"] * with_time
    decoded = spec_files.select("path", "body", *kept).mapInPandas(_decode_batches, _DECODED + ", modified_ts timestamp" * with_time)
    fields = F.from_json("doc", SPEC_FIELDS)
    return decoded.select("spec_id", "format", "parse_ok", fields.alias("s"), *kept).select(
        "spec_id", *kept, "format", "parse_ok", *[F.col(f"s.{f.name}").alias(f.name) for f in SPEC_FIELDS.fields])
