"""Column expressions and per-batch kernels used by the operators."""

from pyspark import cloudpickle

from exprlab.functions import f_distribution, shapley_kernel

# Executors may not have this package installed; the kernel travels with the
# tasks instead.
cloudpickle.register_pickle_by_value(f_distribution)
cloudpickle.register_pickle_by_value(shapley_kernel)
