"""Customer analytics and churn prediction as Spark jobs.

``churnlens.plans`` holds the jobs a team runs (build the mart, train,
batch-predict, explain, load tables); ``churnlens.operators`` the DataFrame
functions they are made of; ``churnlens.sources`` readers and writers;
``churnlens.functions`` shared column expressions and range-partitioned
ranks; ``churnlens.streaming`` the incremental order staging.
"""
