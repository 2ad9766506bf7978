"""Settings of the object store that holds lakes and topics."""

from __future__ import annotations


def object_store_options(endpoint: str, access_key: str | None = None, secret_key: str | None = None,
                         path_style: bool = True, tls: bool | None = None) -> dict[str, str]:
    """Session settings for ``s3a://`` paths on a store chosen by endpoint, keys and path style.

    Without keys the session uses the credentials of its environment. ``tls``
    follows the endpoint's scheme unless given. Pass the result to ``build_session(extra=...)``.
    """
    options = {"endpoint": endpoint, "path.style.access": str(path_style).lower(),
               "connection.ssl.enabled": str(not endpoint.startswith("http://") if tls is None else tls).lower()}
    if access_key and secret_key:
        options |= {"access.key": access_key, "secret.key": secret_key,
                    "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"}
    return {f"spark.hadoop.fs.s3a.{name}": value for name, value in options.items()}
