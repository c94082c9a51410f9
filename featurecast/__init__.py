"""featurecast: turn raw sales tables into model-ready features and forecasts on Spark.

Subpackages:

* ``functions``: cell rules and per-cell encoders as Column expressions;
* ``sources``: delimited export parsing, text-preserving writers, state tables;
* ``operators``: fitting, encoding, profiling, splits, model and training;
* ``plans``: the named end-to-end jobs over a folder of tables;
* ``streaming``: the same jobs over data that keeps arriving.
"""

__version__ = "0.1.0"
