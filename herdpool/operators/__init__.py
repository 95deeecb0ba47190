"""DataFrame transformations. Operators that reuse or iterate on a result materialize it in scratch storage."""
