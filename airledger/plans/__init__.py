"""The jobs that build, publish and maintain the ``customers`` and ``airline`` tables."""
