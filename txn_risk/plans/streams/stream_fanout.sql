SELECT unnest(['topic', 'table']) AS sink, * FROM @stream_features
