"""Column roles of the sky-object catalogue and the rules every job shares.

The raw catalogue carries three encodings of a missing measurement: SQL NULL,
floating-point NaN and the sentinel number -999.  The modelling projection is the
object id, nine numeric features and the class text; a row is *clean* when none of
those columns is NULL, none of the nine doubles is NaN and no numeric column of
the projection equals the sentinel.
"""

from __future__ import annotations

# The nine features, in the order the feature vector uses.
FEATURES = ["ra", "dec", "u", "g", "r", "i", "z", "r_petro", "redshift"]

# Key column carried next to the features (never a feature itself).
ID = "obj_id"

# Raw class column and the single class value that is the negative label.
CLASS = "type"
NEGATIVE_CLASS = "galaxy"

# The modelling projection: id, features, class.
MODEL_COLUMNS = [ID, *FEATURES, CLASS]

# Numeric columns of the projection that are checked for the sentinel.
SENTINEL_COLUMNS = [ID, *FEATURES]

SENTINEL = -999

# Photometric measures profiled per survey field.
MEASURES = ["u", "g", "r", "i", "z", "r_petro", "redshift"]

# Header of a landed `;`-separated catalogue file, and its 15 fields in order.
FILE_HEADER = "objid;field_id;ra;dec;u;g;r;i;z;r_petro;redshift;plate;mjd;fiber_id;type"
FILE_FIELDS = FILE_HEADER.split(";")
