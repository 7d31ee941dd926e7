-- The hex MD5 of the column hash_text in UTF-16LE: code points, then code units, then swapped bytes.
md5(unhex(array_to_string(list_transform(
    flatten(list_transform(
        list_transform(regexp_extract_all(hash_text, '(?s).'), lambda letter: unicode(letter)),
        lambda point: CASE WHEN point < 65536 THEN [point]
                           ELSE [55296 + (point - 65536) // 1024, 56320 + (point - 65536) % 1024] END)),
    lambda unit: printf('%02x%02x', unit % 256, unit // 256)), '')))
