"""The embedding + MLP fare regressor.

* ``network``  - the network's arithmetic in NumPy, run inside Spark tasks
                 on Arrow batches (evaluation, gradients, Adam, one-cycle).
* ``layout``   - the weights table (model_id, tensor, shape, weights):
                 completeness check as a Spark job, loading and saving.
* ``scoring``  - predictions for a DataFrame of feature rows.
* ``training`` - data-parallel training over shards with weight averaging.
"""
