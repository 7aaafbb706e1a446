"""Job definitions. Each job reads its inputs, runs the operators and returns a DataFrame.

Every job takes `(spark, data)`, where `data` is a directory of input tables or an `InputPaths`. Jobs
that save results also take an `output` directory. Each module has a companion `_sql` module with a
reference implementation in DuckDB SQL, which the tests compare results against.
"""
