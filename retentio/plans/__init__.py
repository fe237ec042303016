"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

These read the input tables by name, run the operators and, where the job
stores results, write them below the session's shared folder.
"""
