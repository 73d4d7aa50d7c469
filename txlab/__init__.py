"""txlab: card-fraud and driver-feature data jobs on Spark DataFrames.

The package takes raw transaction and event data through to a scored fraud
model: profiling and cleaning raw text files, point-in-time-correct feature
retrieval, online snapshots kept current from batches or streams, and
training, evaluation and promotion of classifiers.  Every operator is a plain
function from DataFrames to a lazy DataFrame; only sinks and model fitting
run jobs.

Subpackages:

* ``sources``   -- file and table readers and writers, versioned snapshots
* ``functions`` -- column expressions: lenient parsing, derived features
* ``operators`` -- as-of join, newest-per-key, exact sampling, metrics, ...
* ``plans``     -- end-to-end jobs and the named queries built from them
* ``streaming`` -- Structured Streaming jobs for landing files and pushes
"""

__version__ = "0.1.0"
