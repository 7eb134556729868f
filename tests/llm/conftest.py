from tests.conftest import odd, spark

__all__ = ["odd", "spark"]
