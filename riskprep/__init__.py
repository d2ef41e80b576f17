"""riskprep: Spark DataFrame operators for preparing wide tabular data and
modelling credit risk. Profile and clean a table, impute and encode columns,
select features, split and rebalance classes, train and evaluate
classifiers, and write predictions; the loan-default pipeline is a preset
built from those operators."""

__version__ = "0.1.0"
