"""Data-parallel training by parameter averaging (Zinkevich et al., 2010; McMahan et al., 2017).

The examples are sharded across replicas once and stay on the executors. In each epoch, every replica starts from the
same state and takes mini-batch steps over its shard, then the states are averaged. Sharding and random sampling depend
only on the example values and the seed, so the model is independent of input order, cluster setup and task retries.

The numerical code is in `task`, `sums` and `averaging`. An embedding table is `broadcast` to the replicas if its total
size across all epochs and models is small, and `joined` otherwise. Both strategies produce the same model.
"""
