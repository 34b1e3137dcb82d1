SELECT unnest(range(10))::INT AS band,
    unnest(['#FF0000', '#FF4000', '#FF8000', '#FFB000', '#FFD700',
            '#B8FF00', '#80FF00', '#00FF80', '#0080FF', '#0040FF']) AS color
