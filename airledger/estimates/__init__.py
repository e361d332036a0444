"""Fast approximations with known error, and uncertainty estimates, using sketches and sampling."""
