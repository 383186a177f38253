import os

# Spark tasks already use every core, so extra NumPy threads would only cause CPU contention.
os.environ.setdefault("OMP_NUM_THREADS", "1")
