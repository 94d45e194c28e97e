SELECT type, product.* FROM {{product_installs}} AS product JOIN {{periods}} ON updated_at >= since
